"""Join dense regions, where each pivot's window covers almost all rows (e.g. many near-duplicates).

Most members fall into a few clusters (`crowd`) whose internal pairs need no comparison. Core
members are so close to the region's centre that the triangle inequality links them all, so they are
only counted. Members sharing an earlier neighbourhood or a `guest` bit are compared elsewhere. All
members are hashed into blocks, and each pair of blocks forms its own region, a tile, unless both
belong to the same such cluster.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    explode,
    format_string,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from wavetally.functions.values import filled
from wavetally.llm.jaccard.geometry import JoinSettings
from wavetally.operators.joins import join_lookup
from wavetally.workspace import materialize

_CORE, _REST = "core", "rest"
_CLUSTER_KEY = ["region", "crowd"]


def required_block_count(settings: JoinSettings) -> Column:
    """Return an aggregate for the number of blocks (`lots`) needed so that each fits in a task."""
    return ceil(F.sum("load") / settings.region_load).alias("lots")


def assign_block() -> Column:
    """Assign each member to a block by hashing its `doc_id`."""
    return pmod(xxhash64("doc_id"), col("lots"))


def explode_blocks() -> Column:
    """Generate one row per block index."""
    return explode(sequence(lit(0), col("lots") - 1))


class DenseRegions:
    """Members of dense regions, grouped into clusters. The input must have a `central` flag."""

    def __init__(self, members: DataFrame, settings: JoinSettings):
        cluster = (
            when(size("earlier") > 0, format_string("seen%d", get("earlier", 0)))
            .when(col("guest") != 0, format_string("guest%d", "guest"))
            .when(col("central"), _CORE)
        )
        labelled = members.drop("lots").withColumn("crowd", cluster)
        loads = labelled.groupBy(*_CLUSTER_KEY).agg(F.sum("load").alias("crowd_load"))
        # A small cluster would only add an underfilled block to pair with every other block.
        large = loads.filter(2 * col("crowd_load") > settings.region_load)
        final_cluster = when(filled("crowd_load"), col("crowd")).otherwise(_REST)
        clustered = join_lookup(labelled, large, _CLUSTER_KEY, "left").withColumn(
            "crowd", final_cluster
        )
        materialized = materialize(clustered, "dense-members")
        aggregates = F.sum("weight").alias("crowd_weight"), F.min("doc_id").alias(
            "root"
        )
        clusters = materialized.groupBy(*_CLUSTER_KEY).agg(
            required_block_count(settings), *aggregates
        )
        self._crowds = materialize(clusters, "crowds")
        self._members = join_lookup(materialized, self._crowds, _CLUSTER_KEY)

    def core_links(self) -> DataFrame:
        """Return the number of `links` each `doc_id` has within its core, and the core's `root`."""
        core = self._members.filter(col("crowd") == _CORE)
        link_counts = core.selectExpr(
            "doc_id", "root", "crowd_weight - weight AS links"
        )
        return link_counts.filter("links > 0")

    def tiles(self, level: int) -> DataFrame:
        """Return tile members. Per-block `guest` bits limit two-block tiles to cross-block pairs."""
        blocks = self._crowds.select("region", "crowd", explode_blocks()).toDF(
            "region", "theirs", "no"
        )
        needs_comparison = (col("crowd") != col("theirs")) | (col("crowd") == _REST)
        left = concat_ws(":", "crowd", assign_block())
        right = concat_ws(":", "theirs", "no")
        side_bit = (
            when(left < right, 1 << level).when(left > right, 2 << level).otherwise(0)
        )
        return join_lookup(
            self._members, blocks, ["region"], also=needs_comparison
        ).withColumns(
            {
                "region": concat_ws(
                    "+", "region", least(left, right), greatest(left, right)
                ),
                "guest": col("guest").bitwiseOR(side_bit.cast("bigint")),
                "level": lit(level + 2),
            }
        )
