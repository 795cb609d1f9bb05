"""Find near-duplicate groups as the connected components of an exact Jaccard self-join."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrow_udf,
    coalesce,
    col,
    count,
    lit,
    struct,
    when,
)

from wavetally.llm.documents import (
    deduplicate_by_id,
    limit_arrow_batch_size,
    filter_by_ids,
)
from wavetally.llm.jaccard.geometry import JoinSettings
from wavetally.llm.jaccard.neighbourhoods import (
    assign_neighbourhoods,
    profile_shared_shingles,
)
from wavetally.llm.jaccard.regions import join_neighbourhoods
from wavetally.llm.words import iter_shingle_sets
from wavetally.operators.graphs import connected_components
from wavetally.operators.joins import join_lookup
from wavetally.workspace import materialize

DEFAULT_JOIN_SETTINGS = JoinSettings()


def link_similar(
    docs: DataFrame, settings: JoinSettings = DEFAULT_JOIN_SETTINGS
) -> DataFrame:
    """Return `n_shingles`, `component_id` and the link count `n_links` for each `doc_id`.

    A document's set is its distinct shingles, as defined and hashed by `words.shingles`. Two
    documents link if `100 * intersection >= percent * union`, and each connected component is
    identified by its smallest id. A text that is null or has no words has an empty set and no links.
    Rows are deduplicated by id, keeping the greatest text. Rows with a null id are dropped.

    Documents that differ only in an equal number of shingles unique to each are equivalent: they
    have the same distance to every other document. This covers exact duplicates and filled-in
    templates. Only one representative per equivalence class (`first_twin`) goes through the join.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    return _link_texts(deduplicate_by_id(texts), settings)


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = DEFAULT_JOIN_SETTINGS
) -> DataFrame:
    """Keep the row with the smallest id in each `link_similar` component, unchanged.

    Texts with no words are not considered duplicates, and rows with a null id are not compared.
    Both are kept.
    """
    deduplicated = deduplicate_by_id(docs)
    linked = _link_texts(
        deduplicated.select(col("doc_id").cast("bigint"), "text"), settings
    )
    duplicate_ids = linked.filter(col("doc_id") != col("component_id")).select("doc_id")
    return filter_by_ids(
        deduplicated, materialize(duplicate_ids, "near-copies"), "anti"
    )


def _link_texts(texts: DataFrame, settings: JoinSettings) -> DataFrame:
    limit_arrow_batch_size(texts.sparkSession)
    texts = texts.filter(col("doc_id").isNotNull())
    sizes = materialize(
        texts.select("doc_id", _count_shingles(settings.width)), "set-sizes"
    )
    first_anchor = array_min("reach.anchor").alias("anchor")
    signature = struct("n_shingles", "shared", "digest", first_anchor)
    profiles = profile_shared_shingles(texts, sizes, settings).withColumn(
        "likeness", signature
    )
    classes = profiles.groupBy("likeness").agg(
        F.min("doc_id").alias("first_twin"), count("*").alias("weight")
    )
    class_members = materialize(join_lookup(profiles, classes, ["likeness"]), "twins")

    candidates = materialize(
        assign_neighbourhoods(class_members.filter("doc_id = first_twin")), "placed"
    )
    sets = filter_by_ids(texts, candidates).select(
        "doc_id", _pack_shingles(settings.width)
    )
    links = materialize(
        join_neighbourhoods(candidates, materialize(sets, "sets"), settings), "links"
    )
    return sizes.join(
        _propagate_components(class_members, links, settings.percent), "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def _propagate_components(
    class_members: DataFrame, links: DataFrame, percent: int
) -> DataFrame:
    """Propagate each representative's component and link count to its equivalence class."""
    roots = connected_components(links.select("doc_id", "root").toDF("node", "other"))
    counts = links.groupBy(col("doc_id").alias("node")).agg(
        F.sum("links").alias("links")
    )
    representatives = counts.join(roots, "node", "left").withColumnRenamed(
        "node", "first_twin"
    )
    members_link = 100 * col("shared") >= percent * (
        2 * col("n_shingles") - col("shared")
    )
    n_links = coalesce("links", lit(0)) + when(
        members_link, col("weight") - 1
    ).otherwise(0)
    return join_lookup(class_members, representatives, ["first_twin"], "left").select(
        "doc_id",
        when(n_links > 0, coalesce("root", "first_twin")).alias("component_id"),
        n_links.alias("n_links"),
    )


def _count_shingles(width: int) -> Column:
    @arrow_udf("bigint")
    def set_size(texts: pa.Array) -> pa.Array:
        return pa.array(list(map(len, iter_shingle_sets(texts, width))), pa.int64())

    return set_size("text").alias("n_shingles")


def _pack_shingles(width: int) -> Column:
    @arrow_udf("binary")
    def packed_set(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hashes.tobytes() for hashes in iter_shingle_sets(texts, width)],
            pa.binary(),
        )

    return packed_set("text").alias("shingles")
