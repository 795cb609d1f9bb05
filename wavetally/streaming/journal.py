"""Streaming journal aggregations. Spark keeps the aggregation state; changed rows are upserted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or

from wavetally.functions.aggregates import latest_record
from wavetally.functions.values import filled
from wavetally.operators.filters import Waves, filter_waves, parse_waves
from wavetally.plans.journal.cancellations import is_cancellation
from wavetally.plans.reports.cancellations import cancelled_accounts
from wavetally.sources.keyed import KeyedTable
from wavetally.streaming.job import StreamingJob
from wavetally.vocabulary import ACCOUNT_KEY_COLUMNS


class FirstCancellations(StreamingJob):
    """Tracks each account's first cancellation in `waves`. Late data can move it earlier."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str, waves: Waves):
        self._waves = parse_waves(waves)
        super().__init__(
            path,
            KeyedTable(spark, f"{path}/accounts", ACCOUNT_KEY_COLUMNS),
            waves=self._waves,
        )

    def prepare(self, journal: DataFrame) -> DataFrame:
        return cancelled_accounts(filter_waves(journal, self._waves))

    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        self.table.upsert(batch_df)


class PayerStates(StreamingJob):
    """Tracks each payer's latest wave and state, and whether it has ever been cancelled."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(path, KeyedTable(spark, f"{path}/payers", ["id_platce"]))

    def prepare(self, journal: DataFrame) -> DataFrame:
        return (
            journal.filter(filled("id_platce", "report_date"))
            .groupBy("id_platce")
            .agg(
                latest_record("wave_id", "stav").alias("last"),
                bool_or(is_cancellation()).alias("ever_cancelled"),
            )
            .select(
                "id_platce",
                "last.wave_id",
                "last.stav",
                "last.report_date",
                "ever_cancelled",
            )
        )

    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        self.table.upsert(batch_df)
