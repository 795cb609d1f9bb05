"""Trace reissued service IDs back to their original service."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, when

from wavetally.functions.values import filled
from wavetally.operators.graphs import resolve_roots
from wavetally.operators.joins import join_lookup
from wavetally.workspace import materialize


def service_lineage(services: DataFrame) -> DataFrame:
    """Resolve each service's original ID (`root_id`) and number of replacements (`hops`).

    A chain is 'complete' if its root is a reported service, 'dangling' if the root is only
    referenced, and a 'loop' if it runs into a cycle. Each service's latest `replaces_id` is used,
    ignoring nulls and self-references.
    """
    link_report_id = when(col("replaces_id") != col("service_id"), col("report_id"))
    nodes_df = materialize(
        services.filter(filled("service_id"))
        .groupBy(col("service_id").alias("node"))
        .agg(max_by("replaces_id", link_report_id).alias("parent")),
        "predecessors",
    )
    roots_df = nodes_df.filter(~filled("parent")).select(
        "node",
        col("node").alias("root"),
        lit(0).alias("hops"),
        lit(True).alias("reported"),
    )
    paths_df = resolve_roots(nodes_df.filter(filled("parent")))
    replacements_df = join_lookup(
        paths_df, roots_df.select("root", "reported"), ["root"], "left"
    )
    status = (
        when(col("reported"), "complete")
        .when(filled("root"), "dangling")
        .otherwise("loop")
    )
    return replacements_df.unionByName(roots_df).select(
        col("node").alias("service_id"),
        col("root").alias("root_id"),
        "hops",
        status.alias("status"),
    )
