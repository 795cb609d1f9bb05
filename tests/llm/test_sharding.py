import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.llm.corpus import (
    create_docs_from_texts,
    create_edge_case_docs,
    create_docs_from_rows,
    uses_python_udf,
)
from tests.support import to_multiset, force_small_partitions, settings
from wavetally.llm.queries import shard_assignment
from wavetally.llm.sharding import assign_shards, permute_index, write_shards


def collect_permuted_indices(
    spark, num_rows: int, seed: int = 0, first: int = 0
) -> list[int]:
    indices_df = spark.range(first, num_rows).select(
        permute_index(col("id"), num_rows, seed)
    )
    return [index for (index,) in indices_df.collect()]


def get_expected_shard_slots(num_rows: int, num_shards: int) -> Counter:
    return to_multiset(
        (index % num_shards, index // num_shards) for index in range(num_rows)
    )


@pytest.mark.parametrize("count", [1, 2, 3, 5, 16, 17, 1025])
def test_permute_index_is_bijective_for_any_row_count(spark, count):
    assert sorted(collect_permuted_indices(spark, count)) == list(range(count))


def test_permutation_depends_on_seed_and_decorrelates_adjacent_rows(spark):
    indices_a = collect_permuted_indices(spark, 5_000, seed=1)
    indices_b = collect_permuted_indices(spark, 5_000, seed=2)
    for pair in (
        (range(5_000), indices_a),
        (indices_a, indices_b),
        (indices_a[1:], indices_a[:-1]),
    ):
        assert abs(np.corrcoef(*pair)[0, 1]) < 0.05


def test_permutation_scales_to_billions_of_rows_without_lookup_table(spark):
    num_rows = 40_000_000_001
    tail_indices = collect_permuted_indices(spark, num_rows, first=num_rows - 1_000)
    assert (
        len(set(tail_indices)) == 1_000
        and 0 <= min(tail_indices) < num_rows // 10 < max(tail_indices) < num_rows
    )


def test_shard_assignment_is_independent_of_partitioning(spark):
    docs_df = create_docs_from_texts(spark, map(str, range(103)))
    sharded_df = assign_shards(docs_df, 10, seed=4).select("doc_id", "shard", "slot")
    expected = [
        (doc_id, index % 10, index // 10)
        for doc_id, index in enumerate(collect_permuted_indices(spark, 103, seed=4))
    ]
    assert to_multiset(sharded_df) == to_multiset(expected)
    assert not uses_python_udf(sharded_df)
    with force_small_partitions(spark):
        repartitioned_df = assign_shards(docs_df.repartition(7), 10, seed=4)
        assert to_multiset(repartitioned_df.select(sharded_df.columns)) == to_multiset(
            expected
        )


def test_texts_are_shuffled_only_once(spark, capsys):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assign_shards(create_docs_from_texts(spark, "abc"), 2).explain()
    assert "Exchange" not in capsys.readouterr().out.partition("SortMergeJoin")[0]


def test_skewed_key_is_spread_across_partitions(spark):
    docs_df = create_docs_from_rows(
        spark, [(i, str(i)) for i in range(200)] + [(50, "hot")] * 100
    ).repartition(4)
    with force_small_partitions(spark):
        sharded_df = assign_shards(docs_df, 7, hot_repeats=10)
        hot_key_df = sharded_df.withColumn("task", spark_partition_id()).filter(
            "text = 'hot'"
        )
        assert max(to_multiset(hot_key_df.select("task")).values()) < 50
        assert to_multiset(sharded_df) == to_multiset(assign_shards(docs_df, 7))
        assert not uses_python_udf(sharded_df)


def test_assignment_is_deterministic_for_rows_differing_only_in_source(spark):
    rows = [(1, "same", "en", str(source)) for source in range(20)]
    forward_df, reversed_df = (
        assign_shards(create_docs_from_rows(spark, ordered_rows), 3)
        for ordered_rows in (rows, rows[::-1])
    )
    assert to_multiset(forward_df) == to_multiset(reversed_df)


@pytest.mark.parametrize("hot_repeats", [1, 1_000])
def test_edge_case_rows_get_unique_slots_and_preserve_columns(spark, hot_repeats):
    docs_df = create_edge_case_docs(spark)
    sharded_df = assign_shards(docs_df, 4, hot_repeats=hot_repeats)
    assert to_multiset(sharded_df.select("shard", "slot")) == get_expected_shard_slots(
        docs_df.count(), 4
    )
    assert to_multiset(sharded_df.drop("shard", "slot")) == to_multiset(
        docs_df.drop("shard", "slot")
    )
    assert assign_shards(create_docs_from_texts(spark, []), 4).isEmpty()


def test_written_shards_are_in_slot_order(spark, tmp_path):
    with force_small_partitions(spark):
        write_shards(
            assign_shards(create_docs_from_texts(spark, map(str, range(150))), 3),
            str(tmp_path / "out"),
        )
    for shard in range(3):
        files = sorted((tmp_path / f"out/shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(50))


def test_sample_corpus_is_split_into_forty_shards(spark, data_root):
    docs = pq.read_table(data_root / "sf0.001/documents.parquet").to_pylist()
    encoded_texts = {doc["doc_id"]: doc["text"].encode() for doc in docs}
    assignments_df = shard_assignment(spark, str(data_root / "sf0.001"))
    assert to_multiset(
        assignments_df.select("shard", "slot")
    ) == get_expected_shard_slots(len(docs), 40)
    assert to_multiset(assignments_df.drop("shard", "slot")) == to_multiset(
        (doc_id, len(text) + 16, zlib.crc32(text), "rows", None)
        for doc_id, text in encoded_texts.items()
    )
