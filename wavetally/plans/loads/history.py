"""Build SCD Type 2 service history, with validity periods, from daily snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, to_date

from wavetally.functions.aggregates import REPORT_ORDER
from wavetally.functions.values import filled
from wavetally.operators.grouping import earliest_by
from wavetally.operators.joins import join_lookup
from wavetally.operators.sequences import (
    HOT_KEY_ROWS,
    AddNeighbours,
    apply_with_neighbours,
    find_hot_keys,
)
from wavetally.sources.keyed import KeyedTable
from wavetally.sources.stored import StoredTable
from wavetally.workspace import materialize, scratch_scope

VERSIONED_COLUMNS = ("wave_id", "platce_id", "service_state", "tariff", "fee")

_OBSERVATION_COLUMNS = ("service_id", *REPORT_ORDER, *VERSIONED_COLUMNS)


def service_versions(
    observations: DataFrame, hot_keys: Sequence[int] = ()
) -> DataFrame:
    """Collapse each service's consecutive reports with equal versioned columns into one version."""
    return apply_with_neighbours(
        observations, "service_id", REPORT_ORDER, hot_keys, _build_versions
    )


def _build_versions(
    observations: DataFrame, add_neighbours: AddNeighbours
) -> DataFrame:
    values = struct(*VERSIONED_COLUMNS)
    version_starts = add_neighbours(observations, values).filter(
        ~values.eqNullSafe(col("before"))
    )
    valid_from = col("report_date")
    return add_neighbours(
        version_starts.select(*_OBSERVATION_COLUMNS), valid_from
    ).select(
        "service_id",
        col("position").alias("version_no"),
        *VERSIONED_COLUMNS,
        valid_from.alias("valid_from"),
        col("after").alias("valid_to"),
    )


class ServiceHistory:
    """An SCD Type 2 `versions` table backed by a narrow observation log partitioned by day.

    The log is needed because a late-arriving row can split a version, and only the original
    observations show where the second half starts. A merge reads the log only as far back as its
    earliest change; before that, the stored versions are used in place of their observations.
    """

    def __init__(
        self, spark: SparkSession, path: str, hot_key_rows: int = HOT_KEY_ROWS
    ):
        self.versions = KeyedTable(spark, f"{path}/versions", ["service_id"])
        self._log = StoredTable(
            spark, f"{path}/log", to_date("report_date"), clustered=True
        )
        self._hot_key_rows = hot_key_rows

    def merge(self, batch: DataFrame) -> None:
        """Ingest service rows, including late-arriving ones, and rebuild the affected services."""
        observations = batch.filter(filled("service_id", "report_date")).select(
            *_OBSERVATION_COLUMNS
        )
        self._log.append(observations)
        with scratch_scope():
            affected_df = (
                self._around(observations) if self.versions.exists else self._log.read()
            )
            hot_keys = find_hot_keys(affected_df, "service_id", self._hot_key_rows)
            self.versions.upsert(service_versions(affected_df, hot_keys))

    def _around(self, observations: DataFrame) -> DataFrame:
        """Return the rows needed to rebuild services changed by the already logged `observations`."""
        changes = materialize(self._first_news(observations), "news")
        (first_day,) = changes.agg(F.min(to_date("news_from"))).first()
        partitions = [
            day for day in self._log.parts if first_day and day >= str(first_day)
        ]
        needs_replay = col("report_date") >= col("news_from")
        version_starts = self.versions.read().withColumnsRenamed(
            {"valid_from": "report_date", "version_no": "report_id"}
        )
        prior_df = join_lookup(
            version_starts.select(*_OBSERVATION_COLUMNS),
            changes,
            ["service_id"],
            "semi",
            also=~needs_replay,
        )
        replay_df = join_lookup(
            self._log.read(partitions),
            changes,
            ["service_id"],
            "semi",
            also=needs_replay,
        )
        return prior_df.union(replay_df)

    def _first_news(self, observations: DataFrame) -> DataFrame:
        """Return each service's earliest change time. Most rows just match the current version."""
        join_keys = ["service_id", *VERSIONED_COLUMNS]
        candidates = observations.groupBy(*join_keys).agg(
            F.min("report_date").alias("claimed_from")
        )
        current_versions = (
            self.versions.read()
            .filter("valid_to IS NULL")
            .select(*join_keys, "valid_from")
        )
        is_after_start = col("claimed_from") > col("valid_from")
        changes = join_lookup(
            candidates,
            current_versions,
            join_keys,
            "anti",
            nulls_match=True,
            also=is_after_start,
        )
        return earliest_by(changes, ["service_id"], "claimed_from", "news_from")
