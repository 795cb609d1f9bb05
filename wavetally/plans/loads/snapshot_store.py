"""Validate raw service rows and store them partitioned by report day."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, struct, to_date, when

from wavetally.functions.aggregates import sum_money
from wavetally.functions.dates import report_day
from wavetally.functions.values import named
from wavetally.operators.columns import explode_records
from wavetally.operators.joins import join_lookup
from wavetally.sources.stored import StoredTable

STORED = "stored"
QUARANTINE = "quarantine"


class SnapshotStore:
    """Accepted and quarantined rows, overwritten in a single update so totals always reconcile."""

    def __init__(self, spark: SparkSession, path: str):
        outcome_partition = when(col("outcome") == STORED, STORED).otherwise(QUARANTINE)
        self._table = StoredTable(
            spark, path, to_date("report_date"), outcome_partition
        )

    def load(self, services: DataFrame, waves: DataFrame) -> None:
        """Overwrite the partitions for the days in `services`, leaving other days unchanged."""
        both_outcomes = explode(lit([STORED, QUARANTINE])).alias("outcome")
        days = services.select(to_date("report_date").alias("report_date")).distinct()
        partitions = (
            self._table.parts_of(days.select("*", both_outcomes))
            if self._table.exists
            else []
        )
        self._table.replace(classify_rows(services, waves), partitions)

    def day(self, day: date) -> DataFrame:
        """Return the accepted rows for `day`, reading only that day's partition."""
        return self._table.read([f"{day}.{STORED}"]).drop("outcome", "copies")

    def quarantine(self) -> DataFrame:
        """Return the rejected rows with their `outcome` and number of `copies`."""
        return self._table.read(
            partition
            for partition in self._table.parts
            if partition.endswith(QUARANTINE)
        )

    def totals(self) -> DataFrame:
        """Return row counts and fee totals per day and outcome. These reconcile with the input."""
        return (
            self._table.read()
            .groupBy(report_day(), "outcome")
            .agg(
                F.sum("copies").alias("row_count"),
                sum_money(col("fee") * col("copies")).alias("fee_total"),
            )
        )


def classify_rows(services: DataFrame, waves: DataFrame) -> DataFrame:
    """Return each distinct row with its `outcome`, plus one 'repeat' row if it has duplicates.

    Duplicates are stored as a count in `copies`, so any number of identical rows takes only two.
    """
    columns = list(map(named, services.columns))
    row_counts = services.groupBy(*columns).agg(count("*").alias("_deliveries"))
    wave_lookup = waves.select(col("id").alias("wave_id"), lit(True).alias("_listed"))
    outcome = (
        when(col("report_date").isNull(), "no_date")
        .when(col("wave_id").isNull(), "no_wave")
        .when(col("_listed").isNull(), "unknown_wave")
        .when(col("platce_id").isNull(), "no_payer")
        .otherwise(STORED)
    )
    duplicate_count = col("_deliveries") - 1
    original = struct(outcome.alias("outcome"), lit(1).cast("bigint").alias("copies"))
    duplicate = struct(lit("repeat").alias("outcome"), duplicate_count.alias("copies"))
    joined_df = join_lookup(row_counts, wave_lookup, ["wave_id"], "left")
    return explode_records(
        joined_df, columns, [original, when(duplicate_count > 0, duplicate)]
    )
