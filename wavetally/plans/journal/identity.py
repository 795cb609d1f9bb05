"""Identity resolution: group each customer's payers, which should migrate or cancel together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_distinct, when

from wavetally.functions.text import clean_reference
from wavetally.functions.values import filled
from wavetally.operators.graphs import connected_components
from wavetally.operators.joins import join_lookup
from wavetally.plans.journal.cancellations import is_cancellation
from wavetally.vocabulary import REFERENCE_COLUMNS
from wavetally.workspace import materialize


def payer_identity_groups(journal: DataFrame) -> DataFrame:
    """Group payers that are transitively linked by shared customer or account references.

    The group ID is its smallest payer ID. The wave and cancelled payer counts show whether a
    group was split across waves or only partially cancelled.
    """
    payer_facts = materialize(
        journal.filter(filled("id_platce"))
        .groupBy("id_platce", "wave_id", *REFERENCE_COLUMNS)
        .agg(bool_or(is_cancellation()).alias("cancelled")),
        "payer-facts",
    )
    components = connected_components(
        _build_payer_edges(payer_facts)
    ).withColumnRenamed("node", "id_platce")
    members = join_lookup(payer_facts, components, ["id_platce"], "left").withColumn(
        "group_id", coalesce("root", "id_platce")
    )
    group_stats = members.groupBy("group_id").agg(
        count_distinct("id_platce").alias("group_payers"),
        count_distinct("wave_id").alias("group_waves"),
        count_distinct(when(col("cancelled"), col("id_platce"))).alias(
            "group_cancelled"
        ),
    )
    return join_lookup(
        members.select("id_platce", "group_id").distinct(), group_stats, ["group_id"]
    )


def _build_payer_edges(payer_facts: DataFrame) -> DataFrame:
    """Link each payer to the smallest payer ID sharing a reference, giving n edges, not n^2."""
    cleaned_df = payer_facts.select(
        col("id_platce").alias("node"),
        *(clean_reference(col(name)).alias(name) for name in REFERENCE_COLUMNS),
    )
    payer_refs = cleaned_df.unpivot(
        "node", list(REFERENCE_COLUMNS), "kind", "reference"
    ).filter(filled("reference"))
    shared_refs = (
        payer_refs.groupBy("reference", "kind")
        .agg(F.min("node").alias("other"), F.max("node").alias("last"))
        .filter("other != last")
    )
    return join_lookup(payer_refs, shared_refs, ["reference", "kind"]).select(
        "node", "other"
    )
