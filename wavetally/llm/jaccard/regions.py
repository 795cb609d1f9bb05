"""Join neighbourhoods of any size by partitioning them into regions that fit in a task.

Oversized regions are split by pivots across the cluster, one level at a time. A region that fits is
split further inside its task. Regions that pivots cannot split are handled by `dense`.

Shingles stay in a separate table until a task needs them, so only ids are replicated.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    get,
    lit,
    min_by,
    pmod,
    posexplode,
    size,
    struct,
    xxhash64,
)

from wavetally.llm.jaccard.dense import (
    DenseRegions,
    explode_blocks,
    required_block_count,
    assign_block,
)
from wavetally.llm.jaccard.geometry import (
    LINK_SCHEMA,
    MAX_LEVEL,
    MAX_SPLIT_COST_RATIO,
    JoinSettings,
    is_central,
    join_region,
    split_voronoi_regions,
)
from wavetally.operators.joins import join_lookup
from wavetally.session import task_count
from wavetally.workspace import materialize

_MEMBER_COLUMNS = ["doc_id", "weight", "load", "earlier", "guest"]


def join_neighbourhoods(
    candidates: DataFrame, sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Find all links among `candidates` that share one of their `anchors`.

    `sets` holds their packed `shingles`. Returns one row per linked `doc_id` and region, with its
    local `links` count and component `root`. Each link is counted in exactly one region.
    """
    memberships = candidates.select("*", posexplode("anchors").alias("visit", "anchor"))
    members = memberships.select(
        col("anchor").cast("string").alias("region"),
        "doc_id",
        "weight",
        (col("n_shingles") + settings.document_load).alias("load"),
        F.slice("anchors", 1, col("visit")).alias("earlier"),
        lit(0).cast("bigint").alias("guest"),
    )

    def find_links(region: pa.Table) -> pa.Table:
        return pa.concat_tables(
            join_region(region, region["level"][0].as_py(), settings)
        )

    regions, core_links = _cut_to_size(members, sets, settings)
    partitioned = regions.join(sets, "doc_id").repartition(
        task_count(candidates.sparkSession), "region"
    )
    region_links = partitioned.groupBy("region").applyInArrow(find_links, LINK_SCHEMA)
    return reduce(DataFrame.union, core_links, region_links)


def _cut_to_size(
    members: DataFrame, sets: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, list[DataFrame]]:
    """Return task-sized regions, with the `level` to resume splitting at, and the dense cores' links."""
    finished, core_links = [], []
    for level in range(MAX_LEVEL + 1):
        members = materialize(_add_block_counts(members, settings), "regions")
        finished.append(members.filter("lots = 1").withColumn("level", lit(level)))
        oversized = members.filter("lots > 1")
        if oversized.isEmpty():
            break
        parts = materialize(
            _split_regions(oversized, sets, level, settings), "region-parts"
        )
        splits = materialize(_evaluate_splits(oversized, parts, level), "cuts")
        accepted, rejected = (
            splits.filter(cond).select("region") for cond in ("pays", "NOT pays")
        )
        if not rejected.isEmpty():
            central_flags = parts.select("region", "doc_id", "central").distinct()
            unsplit = oversized.join(rejected, "region").join(
                central_flags, ["region", "doc_id"]
            )
            dense = DenseRegions(unsplit, settings)
            finished.append(dense.tiles(level))
            core_links.append(dense.core_links())
        if accepted.isEmpty():
            break
        subregion_id = concat_ws("/", "region", "part").alias("region")
        members = parts.join(accepted, "region").select(subregion_id, *_MEMBER_COLUMNS)
    regions = (df.select("region", "level", *_MEMBER_COLUMNS) for df in finished)
    return reduce(DataFrame.union, regions), core_links


def _add_block_counts(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Add each region's block count (`lots`), dropping regions covered by an earlier neighbourhood."""
    first_anchor = struct(get("earlier", 0).alias("anchor"))
    is_covered = (F.min(first_anchor) == F.max(first_anchor)) & (
        F.min(size("earlier")) > 0
    )
    regions = members.groupBy("region").agg(
        required_block_count(settings), is_covered.alias("has_met")
    )
    return join_lookup(
        members, regions.filter("NOT has_met").drop("has_met"), ["region"]
    )


def _split_regions(
    oversized: DataFrame, sets: DataFrame, level: int, settings: JoinSettings
) -> DataFrame:
    """Sample each region's pivots and replicate them to its blocks to assign subregions (`part`)."""
    sample_hash = xxhash64("region", "doc_id")
    bucket = pmod(sample_hash, lit(settings.pivots)).alias("urn")
    sampled = oversized.groupBy("region", "lots", bucket).agg(
        min_by("doc_id", sample_hash).alias("doc_id")
    )
    pivots = materialize(sampled.join(sets, "doc_id"), "pivots")
    blocks = oversized.join(sets, "doc_id").withColumn("lot", assign_block())
    output_columns = ["region", *_MEMBER_COLUMNS, "central"]

    def split_block(block: pa.Table, region_pivots: pa.Table) -> pa.Table:
        block = block.append_column(
            "central", pa.array(is_central(block, region_pivots, settings.percent))
        )
        parts = split_voronoi_regions(
            block, region_pivots.sort_by("doc_id"), level, settings
        )
        return pa.concat_tables(
            part.select(output_columns).append_column(
                "part", pa.repeat(index, len(part))
            )
            for index, part in enumerate(parts)
        )

    schema = f"{oversized.select('region', *_MEMBER_COLUMNS).schema.toDDL()}, central boolean, part bigint"
    pivots_by_block = pivots.withColumn("lot", explode_blocks()).groupBy(
        "region", "lot"
    )
    return (
        blocks.groupBy("region", "lot")
        .cogroup(pivots_by_block)
        .applyInArrow(split_block, schema)
    )


def _evaluate_splits(oversized: DataFrame, parts: DataFrame, level: int) -> DataFrame:
    """Flag the regions whose split reduces the pairwise comparison cost enough to accept (`pays`)."""
    cost = F.pow(F.sum("load"), 2)
    before = oversized.groupBy("region").agg(
        (MAX_SPLIT_COST_RATIO * cost).alias("gain")
    )
    after = parts.groupBy("region", "part").agg((-cost).alias("gain")).drop("part")
    should_split = (F.sum("gain") >= 0) & lit(level < MAX_LEVEL)
    return before.unionByName(after).groupBy("region").agg(should_split.alias("pays"))
