"""Alerts on services that are reported active shortly after their payer was cancelled."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, when

from wavetally.functions.dates import seconds_between
from wavetally.functions.values import filled
from wavetally.operators.filters import filter_state
from wavetally.operators.joins import join_lookup
from wavetally.plans.crosschecks.states import rename_payer_key
from wavetally.sources.stored import StoredTable
from wavetally.streaming.job import StreamingJob, append_once
from wavetally.vocabulary import ACTIVE

ALERT_HOURS = 48
ALERT_COLUMNS = (
    "report_id",
    "report_date",
    "wave_id",
    "platce_id",
    "service_id",
    "fee",
)


class CancellationAlerts(StreamingJob):
    """Appends one alert per active service row reported within `hours` after a cancellation.

    Either side can arrive arbitrarily late, so a stream-stream join would keep unbounded state
    and pair each of a payer's services with each of its cancellations. Instead, both are stored in
    tumbling windows of `hours`. A row matches if and only if its payer's first cancellation in the
    same window is at or before it, or the last one in the previous window is within `hours` of it.
    This takes one lookup per row.
    """

    def __init__(self, spark: SparkSession, path: str, hours: int = ALERT_HOURS):
        self._seconds = hours * 3600
        super().__init__(
            path, StoredTable(spark, f"{path}/alerts", self._period()), hours=hours
        )
        self._seen = StoredTable(
            spark, f"{path}/seen", self._period(), col("side"), clustered=True
        )

    def prepare(self, services: DataFrame, journal: DataFrame) -> DataFrame:
        active = filter_state(services, ACTIVE, "service_state").select(
            *ALERT_COLUMNS, lit("active").alias("side")
        )
        cancelled = filter_state(rename_payer_key(journal)).select(
            "report_date", "platce_id", lit("cancelled").alias("side")
        )
        events = active.unionByName(cancelled, allowMissingColumns=True)
        return events.filter(filled("platce_id", "report_date"))

    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        append_once(self._seen, batch_df, batch_no)
        periods = set()
        for partition in self._seen.last_written:
            period, side = partition.split(".")
            periods.update(
                [int(period)] if side == "active" else [int(period), int(period) + 1]
            )
        active = self._seen.read(f"{period}.active" for period in periods)
        cancelled = self._seen.read(
            f"{p - lag}.cancelled" for p in periods for lag in (0, 1)
        )
        alerts = self._matches(active, cancelled)
        if self.table.exists:
            alerts = alerts.join(
                self.table.read(map(str, periods)), "report_id", "anti"
            )
        append_once(self.table, alerts, batch_no)

    def _matches(self, active: DataFrame, cancelled: DataFrame) -> DataFrame:
        event_time = col("report_date")
        period_offset = col("periods_ahead")
        time_bounds = (
            cancelled.withColumn("periods_ahead", explode(lit([0, 1])))
            .groupBy("platce_id", (self._period() + period_offset).alias("period"))
            .agg(
                F.min(when(period_offset == 0, event_time)).alias("first_inside"),
                F.max(when(period_offset == 1, event_time)).alias("last_before"),
            )
        )
        in_range = (col("first_inside") <= event_time) | (
            seconds_between(col("last_before"), event_time) <= self._seconds
        )
        services = active.withColumn("period", self._period())
        matched = join_lookup(
            services, time_bounds, ["platce_id", "period"], "semi", also=in_range
        )
        return matched.select(*ALERT_COLUMNS).distinct()

    def _period(self) -> Column:
        epoch = lit("1970-01-01").cast("timestamp_ntz")
        return floor(seconds_between(epoch, col("report_date")) / self._seconds)
