"""Prefix filtering: separate documents that cannot link before any pivots are chosen.

Unrelated texts are all at distance 1 from each other and from every pivot, so they fall inside
every window. Pivots can therefore only partition documents that share shingles.

With shingles in a global order, rarest first, two linked documents overlap so much that their first
shared shingle is in the prefix of both (Chaudhuri, Ganti and Kaushik, 2006). Each shingle has an
`anchor`, the smallest id of the documents containing it. A document is assigned to the
neighbourhood (candidate group) of each of its prefix shingles' anchors.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    collect_set,
    desc,
    expr,
    floor,
    inline,
    max_by,
    sort_array,
    struct,
)

from wavetally.llm.jaccard.geometry import JoinSettings
from wavetally.llm.words import mix64, find_run_starts, iter_shingle_sets
from wavetally.operators.joins import join_lookup
from wavetally.session import task_count

# A hot shingle must account for at least 1/N of all occurrences, so there are at most N of them.
MAX_HOT_SHINGLES = 1 << 20

_BUCKETS_PER_TASK = 4
_MIN_HOT_FREQUENCY = 4
_SHARED_COUNTS_SCHEMA = (
    "doc_id bigint, holders bigint, anchor bigint, shingles bigint, digest bigint"
)


def profile_shared_shingles(
    docs: DataFrame, sizes: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Profile the documents that share enough shingles with the rest of the corpus to possibly link.

    Returns `doc_id`, `n_shingles`, the `shared` shingle count, a `digest` of the shared shingles,
    and `reach`, which lists each prefix `anchor` with the largest set size that could match through
    it (`largest_partner`).
    """
    total = sizes.agg(F.sum("n_shingles")).first()[0] or 0
    grouped = _count_shared_shingles(docs, total, settings).groupBy(
        "doc_id", "holders", "anchor"
    )
    counts = grouped.agg(
        F.sum("shingles").alias("shingles"), bit_xor("digest").alias("digest")
    )
    by_frequency_desc = Window.partitionBy("doc_id").orderBy(
        desc("holders"), desc("anchor")
    )
    cumulative = counts.select(
        "doc_id",
        "anchor",
        F.sum("shingles").over(by_frequency_desc).alias("remaining"),
        bit_xor("digest").over(by_frequency_desc).alias("digest"),
    )
    remaining = col("remaining")
    size = col("n_shingles")
    percent = settings.percent
    prefixes = cumulative.join(sizes, "doc_id").filter(
        100 * remaining >= percent * size
    )
    max_match_size = floor(remaining * (100 + percent) / percent) - size
    return prefixes.groupBy("doc_id", "n_shingles").agg(
        F.max(remaining).alias("shared"),
        max_by("digest", remaining).alias("digest"),
        collect_list(struct("anchor", max_match_size.alias("largest_partner"))).alias(
            "reach"
        ),
    )


def assign_neighbourhoods(profiles: DataFrame) -> DataFrame:
    """Return the sorted `anchors` under which each profile may match. Requires a `weight` column."""
    memberships = profiles.select("doc_id", "n_shingles", "weight", inline("reach"))
    anchor_stats = memberships.groupBy("anchor").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("has_two"),
        F.min("n_shingles").alias("smallest"),
        F.max("largest_partner").alias("largest_wanted"),
    )
    size_filter = expr("smallest <= largest_partner AND n_shingles <= largest_wanted")
    candidates = join_lookup(
        memberships,
        anchor_stats.filter("has_two"),
        ["anchor"],
        "semi",
        also=size_filter,
    )
    return candidates.groupBy("doc_id", "n_shingles", "weight").agg(
        sort_array(collect_set("anchor")).alias("anchors")
    )


def _count_shared_shingles(
    docs: DataFrame, total: int, settings: JoinSettings
) -> DataFrame:
    """Return partial shared-shingle counts by `doc_id`, document frequency (`holders`) and `anchor`."""
    spark = docs.sparkSession
    n_buckets = max(
        total // settings.bucket_shingles + 1, _BUCKETS_PER_TASK * task_count(spark)
    )
    hot = spark.sparkContext.broadcast(_find_hot_shingles(docs, total, settings))
    pack = partial(_pack_postings, hot, n_buckets, settings)
    packed = docs.mapInArrow(pack, "bucket bigint, hashes binary, ids binary")
    return packed.groupBy("bucket").applyInArrow(
        lambda rows: _count_shared_in_bucket(hot, rows), _SHARED_COUNTS_SCHEMA
    )


def _find_hot_shingles(
    docs: DataFrame, total: int, settings: JoinSettings
) -> tuple[np.ndarray, ...]:
    """Return the most frequent shingles, sorted by hash, with their document frequencies and anchors.

    Frequencies may be undercounted. This affects the prefix order but not which documents link.
    """
    partial_counts = docs.mapInArrow(
        partial(_count_doc_frequencies, settings),
        "shingle bigint, holders bigint, anchor bigint",
    )
    counts = partial_counts.groupBy("shingle").agg(
        F.sum("holders").alias("holders"), F.min("anchor").alias("anchor")
    )
    hot = counts.filter(
        col("holders") >= max(settings.hot_documents, total / MAX_HOT_SHINGLES)
    )
    shingles, doc_freqs, anchors = (
        column.to_numpy() for column in hot.toArrow().columns
    )
    order = np.argsort(shingles.view(np.uint64))
    return shingles.view(np.uint64)[order], doc_freqs[order], anchors[order]


def _iter_postings(
    batches: Iterable[pa.RecordBatch], settings: JoinSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield parallel arrays of shingle hashes and ids for a bounded number of documents at a time."""
    ids, sets, buffered = [], [], 0
    for batch in batches:
        batch_sets = iter_shingle_sets(batch["text"], settings.width)
        for doc_id, shingles in zip(batch["doc_id"].to_numpy(), batch_sets):
            ids.append(doc_id)
            sets.append(shingles)
            buffered += len(shingles) + 1
            if buffered >= settings.bucket_shingles:
                yield np.concatenate(sets), np.repeat(ids, list(map(len, sets)))
                ids, sets, buffered = [], [], 0
    if ids:
        yield np.concatenate(sets), np.repeat(ids, list(map(len, sets)))


def _group_by_shingle(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return distinct shingles, their document frequencies and anchors, and ids sorted by shingle."""
    order = np.argsort(hashes)
    hashes, ids = hashes[order], ids[order]
    starts = find_run_starts(hashes)
    return (
        hashes[starts],
        np.diff(starts, append=len(ids)),
        np.minimum.reduceat(ids, starts),
        ids,
    )


def _count_doc_frequencies(
    settings: JoinSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for hashes, ids in _iter_postings(batches, settings):
        shingles, doc_freqs, anchors, _ = _group_by_shingle(hashes, ids)
        counts = {
            "shingle": shingles.view(np.int64),
            "holders": doc_freqs,
            "anchor": anchors,
        }
        yield pa.record_batch(counts).filter(doc_freqs >= _MIN_HOT_FREQUENCY)


def _find_in_sorted(
    hashes: np.ndarray, sorted_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the `hashes` present in `sorted_hashes`, and their positions there."""
    positions = np.searchsorted(sorted_hashes, hashes)
    in_bounds = np.flatnonzero(positions < len(sorted_hashes))
    matches = in_bounds[sorted_hashes[positions[in_bounds]] == hashes[in_bounds]]
    return matches, positions[matches]


def _pack_postings(
    hot: Broadcast,
    n_buckets: int,
    settings: JoinSettings,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pack postings by bucket, at just over eight bytes each. Hot shingles are salted by `doc_id`."""
    for hashes, ids in _iter_postings(batches, settings):
        bucket_keys, (salted, _) = hashes.copy(), _find_in_sorted(hashes, hot.value[0])
        bucket_keys[salted] = mix64(ids[salted].view(np.uint64))
        bucket = (bucket_keys % np.uint64(n_buckets)).astype(
            np.min_scalar_type(n_buckets)
        )
        order = np.argsort(bucket, kind="stable")
        bucket, hashes, ids = bucket[order], hashes[order], ids[order]
        starts = find_run_starts(bucket).tolist()
        chunks = list(map(slice, starts, [*starts[1:], len(ids)]))
        deltas = np.diff(ids, prepend=0)
        deltas[starts] = ids[starts]
        packed_ids = [
            pa.compress(deltas[chunk].tobytes(), "zstd", asbytes=True)
            for chunk in chunks
        ]
        yield pa.record_batch(
            {
                "bucket": bucket[starts].astype(np.int64),
                "hashes": pa.array(
                    [hashes[chunk].tobytes() for chunk in chunks], pa.binary()
                ),
                "ids": pa.array(packed_ids, pa.binary()),
            }
        )


def _unpack_postings(bucket: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    hashes = bucket["hashes"].to_pylist()
    ids = [
        np.frombuffer(
            pa.decompress(deltas, len(hash_bytes), "zstd"), dtype=np.int64
        ).cumsum()
        for hash_bytes, deltas in zip(hashes, bucket["ids"].to_pylist())
    ]
    return np.frombuffer(b"".join(hashes), dtype=np.uint64), np.concatenate(ids)


def _count_shared_in_bucket(hot: Broadcast, bucket: pa.Table) -> pa.Table:
    shingles, local_freqs, anchors, ids = _group_by_shingle(*_unpack_postings(bucket))
    hot_shingles, hot_freqs, hot_anchors = hot.value
    doc_freqs, (salted, hot_idx) = local_freqs.copy(), _find_in_sorted(
        shingles, hot_shingles
    )
    doc_freqs[salted], anchors[salted] = hot_freqs[hot_idx], hot_anchors[hot_idx]

    shared = doc_freqs > 1
    ids = ids[np.repeat(shared, local_freqs)]
    shingle_idx = np.repeat(np.flatnonzero(shared), local_freqs[shared])
    order = np.lexsort((anchors[shingle_idx], doc_freqs[shingle_idx], ids))
    ids, shingle_idx = ids[order], shingle_idx[order]
    starts = find_run_starts(ids, doc_freqs[shingle_idx], anchors[shingle_idx])
    return pa.table(
        {
            "doc_id": ids[starts],
            "holders": doc_freqs[shingle_idx[starts]],
            "anchor": anchors[shingle_idx[starts]],
            "shingles": np.diff(starts, append=len(ids)),
            "digest": np.bitwise_xor.reduceat(shingles[shingle_idx], starts).view(
                np.int64
            ),
        }
    )
