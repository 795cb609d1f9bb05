"""Record linkage for payers whose ID may have changed between exports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, first, levenshtein, lit, struct

from wavetally.functions.text import clean_text
from wavetally.functions.values import filled
from wavetally.operators.joins import join_lookup, join_salted
from wavetally.operators.similarity import within_one_edit
from wavetally.workspace import materialize


def rekeyed_payer_candidates(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return all pairs of missing and new payers with the same account or names within one edit.

    Payers with multiple rows are excluded because they have no single name or account. Both match
    types share one equi-join, which generates only payer pairs that appear in the result.
    """
    unmatched = materialize(_unmatched_payers(old, new), "lone-payers")
    missing, added = (
        unmatched.filter(col("side") == side).select(
            *(
                col(name).alias(f"{side}_{name}")
                for name in ("platce_id", "account", "name")
            )
        )
        for side in ("old", "new")
    )
    same_account = coalesce(col("old_account") == col("new_account"), lit(False))
    similar_names = within_one_edit(missing, added, "old_name", "new_name")
    name_candidates = join_lookup(missing, similar_names, ["old_name"])
    missing_keyed = _with_match_key(missing, "account", "old_account").union(
        _with_match_key(name_candidates, "name", "new_name").drop("new_name")
    )
    added_keyed = _with_match_key(added, "account", "new_account").union(
        _with_match_key(added, "name", "new_name")
    )
    pairs = join_salted(
        materialize(missing_keyed, "sought"), added_keyed, ["match_on", "match_value"]
    )
    # Deduplicate pairs that match on both account and name by keeping the account match.
    return pairs.filter((col("match_on") == "account") | ~same_account).select(
        "old_platce_id",
        "new_platce_id",
        same_account.alias("same_account"),
        levenshtein("old_name", "new_name").cast("bigint").alias("name_distance"),
    )


def _with_match_key(payers: DataFrame, match_on: str, column: str) -> DataFrame:
    return payers.withColumns({"match_on": lit(match_on), "match_value": col(column)})


def _unmatched_payers(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return payers with exactly one row across both exports, and the `side` it comes from."""
    old_rows, new_rows = (
        df.filter(filled("platce_id")).select(
            "platce_id",
            struct(lit(side).alias("side"), "ca_ref_no", "payer_name").alias("row"),
        )
        for side, df in (("old", old), ("new", new))
    )
    payers = (
        old_rows.union(new_rows)
        .groupBy("platce_id")
        .agg(count("*").alias("rows"), first("row").alias("row"))
    )
    return payers.filter("rows = 1").select(
        "platce_id",
        "row.side",
        clean_text(col("row.ca_ref_no")).alias("account"),
        clean_text(col("row.payer_name")).alias("name"),
    )
