"""Root resolution and connected components, with iteration counts logarithmic in path length.

Every iteration is checkpointed to the shared directory, which truncates the lineage and limits
recomputation after an executor failure to the current iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    when,
)

from wavetally.functions.values import filled
from wavetally.operators.joins import join_lookup
from wavetally.workspace import materialize

# Three pointer jumps per iteration quadruple the length of each path.
_JUMPS_PER_PASS = 3


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Follow `node` -> `parent` edges, one per node, to the first ID that has no parent.

    Returns `node`, `root` and `hops`. The last two are null if the path enters a cycle.

    Uses pointer jumping. A path of n edges contains one of n - 1, so every iteration resolves at
    least one path until only those that enter a cycle remain.
    """
    initial_paths = edges.select(
        "node",
        col("parent").alias("reached"),
        lit(1).cast("bigint").alias("hops"),
        lit(True).alias("walking"),
    )
    paths, active_count = _checkpoint_paths(initial_paths)
    while active_count:
        active_paths = paths.filter("walking")
        for _ in range(_JUMPS_PER_PASS):
            active_paths = _jump_pointers(active_paths, paths)
        paths, new_active_count = _checkpoint_paths(
            paths.filter("NOT walking").unionByName(active_paths)
        )
        if new_active_count == active_count:
            break
        active_count = new_active_count
    is_resolved = ~col("walking")
    return paths.select(
        "node",
        when(is_resolved, col("reached")).alias("root"),
        when(is_resolved, col("hops")).alias("hops"),
    )


def _checkpoint_paths(paths: DataFrame) -> tuple[DataFrame, int]:
    checkpointed = materialize(paths, "walks")
    return checkpointed, checkpointed.filter("walking").count()


def _jump_pointers(active_paths: DataFrame, paths: DataFrame) -> DataFrame:
    successors = paths.select(
        col("node").alias("reached"),
        struct("reached", "hops", "walking").alias("onward"),
    )
    return join_lookup(active_paths, successors, ["reached"], "left").select(
        "node",
        coalesce("onward.reached", "reached").alias("reached"),
        (col("hops") + coalesce("onward.hops", lit(0))).alias("hops"),
        coalesce("onward.walking", lit(False)).alias("walking"),
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph of `node` - `other` edges.

    Returns each `node` with the smallest ID in its component as `root`. Root nodes are omitted.

    Alternates the large-star and small-star operations of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Neither increases the edge count or collects adjacency lists.
    """
    oriented_edges = input_edges.filter(col("node") != col("other")).select(
        greatest("node", "other").alias("high"), least("node", "other").alias("low")
    )
    edges = materialize(oriented_edges.distinct(), "edges")
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _min_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with that node's smallest lower neighbour, if any."""
    min_neighbours = _min_neighbour(edges).withColumnRenamed("high", "low")
    joined = join_lookup(edges, min_neighbours, ["low"], "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest of those neighbours."""
    joined = join_lookup(edges, _min_neighbour(edges), ["high"])
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(high.alias("high"), col("lowest").alias("low")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.select(col("high").alias("node"), "low").unionByName(
        edges.select(col("low").alias("node")), allowMissingColumns=True
    )
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("links"), bool_or(filled("low")).alias("links_down")
    )
    return degrees.filter(col("links_down") & (col("links") > 1)).isEmpty()
