"""Incrementally sync a stored replica of an export by applying only the changed rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from wavetally.functions.values import filled
from wavetally.operators.columns import tag_source, union_by_name
from wavetally.operators.joins import join_lookup, only_in
from wavetally.plans.exports import PAYER_KEY
from wavetally.sources.keyed import KeyedTable
from wavetally.sources.stored import StoredTable
from wavetally.vocabulary import SOURCE_HEADER
from wavetally.workspace import materialize

TRACKED_COLUMNS = (
    "wave_id",
    "cu_ref_no",
    "ca_ref_no",
    "payer_name",
    "service_state",
    "tariff",
    "fee",
)


class ExportReplica:
    """A replica `table` with one row per key, plus the `quarantine` table from the latest sync."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = PAYER_KEY,
        tracked_columns: Sequence[str] = TRACKED_COLUMNS,
    ):
        self._keys = list(keys)
        self._tracked = list(tracked_columns)
        self.table = KeyedTable(spark, f"{path}/copy", keys)
        self.quarantine = StoredTable(spark, f"{path}/quarantine", col(SOURCE_HEADER))

    def synchronise(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Sync the replica to `new_df`, initialising it from `old_df` if it does not exist.

        If a key is null or duplicated in either export, all of its rows are quarantined and its
        existing replica row is left unchanged. Returns the `action` ('insert', 'update', 'delete'
        or 'keep') and the post-sync stored values for every other key.
        """
        invalid_keys = materialize(self._unusable_keys(old_df, new_df), "unusable-keys")
        tagged_exports = union_by_name(
            tag_source(old_df, "old"), tag_source(new_df, "new")
        )
        self.quarantine.replace(
            join_lookup(
                tagged_exports, invalid_keys, self._keys, "semi", nulls_match=True
            ),
            self.quarantine.parts,
        )

        def select_valid_rows(df: DataFrame) -> DataFrame:
            return only_in(
                df.select(*self._keys, *self._tracked), invalid_keys, self._keys
            )

        if not self.table.exists:
            self.table.reset(select_valid_rows(old_df))
        plan = materialize(
            self._plan(select_valid_rows(self.table.read()), select_valid_rows(new_df)),
            "sync-plan",
        )
        upserts = plan.filter(col("action").isin("insert", "update")).drop("action")
        self.table.upsert(upserts, removed=plan.filter("action = 'delete'"))
        return plan.select(*self._keys, "action").join(
            self.table.read(), self._keys, "left"
        )

    def _unusable_keys(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        key_counts = (
            old_df.groupBy(*self._keys)
            .count()
            .union(new_df.groupBy(*self._keys).count())
        )
        return key_counts.filter(~filled(*self._keys) | (col("count") > 1)).drop(
            "count"
        )

    def _plan(self, stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
        before = stored_df.select(*self._keys, struct(*self._tracked).alias("before"))
        after = new_df.select(*self._keys, struct(*self._tracked).alias("after"))
        action = (
            when(col("before").isNull(), "insert")
            .when(col("after").isNull(), "delete")
            .when(col("before") == col("after"), "keep")
            .otherwise("update")
        )
        joined_df = before.join(after, self._keys, "full")
        return joined_df.select(*self._keys, action.alias("action"), "after.*")
