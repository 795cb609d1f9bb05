"""Per-payer Detail sheet totals, updated incrementally from the service and journal streams."""

from datetime import date, timedelta
from itertools import compress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, lit, when

from wavetally.functions.aggregates import sum_money
from wavetally.functions.dates import start_of_day
from wavetally.functions.values import filled
from wavetally.operators.filters import Waves, filter_since, filter_state, parse_waves
from wavetally.operators.joins import join_lookup, only_in
from wavetally.plans.reports.services import current_rows
from wavetally.sources.keyed import KeyedTable
from wavetally.streaming.job import StreamingJob
from wavetally.workspace import materialize

_AGGREGATE_KEY = ("platce_id", "wave_id", "kind", "fresh")

# Predicates for aggregate rows that also affect the results of other payers.
_FLAG_PREDICATES = {
    "fresh_load": "kind != 'cancellation' AND fresh",
    "cancellation": "kind = 'cancellation'",
    "fresh_cancellation": "kind = 'cancellation' AND fresh",
    "cancellation_without_payer": "kind = 'cancellation' AND platce_id IS NULL",
    "fresh_cancellation_without_payer": "kind = 'cancellation' AND platce_id IS NULL AND fresh",
}


class LiveDetail(StreamingJob):
    """Maintains each payer's row count and fee total in the Detail sheet of the given waves.

    The cutoff is unknown until the day's first row arrives, and one cancellation can empty the
    sheet, so the stream aggregates both candidate days per payer. A micro-batch updates only its
    own payers; the view is fully recomputed only when such an event is first seen.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str, waves: Waves, as_of: date):
        self._waves = parse_waves(waves)
        self._as_of = as_of
        view = KeyedTable(spark, f"{path}/view", ["platce_id"])
        super().__init__(path, view, waves=self._waves, as_of=as_of)
        self._tallies = KeyedTable(spark, f"{path}/tallies", _AGGREGATE_KEY)

    def prepare(self, services: DataFrame, journal: DataFrame) -> DataFrame:
        fallback_day = self._as_of - timedelta(days=1)
        is_fresh = (col("report_date") >= start_of_day(self._as_of)).alias("fresh")
        is_selected_wave = col("wave_id").isin(self._waves)
        # Other waves only indicate whether the day's load has begun, so aggregate them together.
        service_rows = filter_since(services, fallback_day).select(
            when(is_selected_wave, col("platce_id")).alias("platce_id"),
            when(is_selected_wave, col("wave_id")).alias("wave_id"),
            when(is_selected_wave, "service").otherwise("other_wave").alias("kind"),
            is_fresh,
            "fee",
        )
        cancellations = current_rows(
            filter_state(journal), self._waves, fallback_day
        ).select(
            col("id_platce").alias("platce_id"),
            lit("cancellation").alias("kind"),
            is_fresh,
        )
        return (
            service_rows.unionByName(cancellations, allowMissingColumns=True)
            .groupBy(*_AGGREGATE_KEY)
            .agg(count("*").alias("rows"), F.sum("fee").alias("fee"))
        )

    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        updates = materialize(batch_df, "tallies")
        self._tallies.upsert(updates)
        previous_flags = self.table.progress.get("seen")
        batch_flags = updates.agg(
            *(
                bool_or(expr(predicate)).alias(name)
                for name, predicate in _FLAG_PREDICATES.items()
            )
        )
        flags = sorted(
            {*(previous_flags or []), *compress(_FLAG_PREDICATES, batch_flags.first())}
        )
        aggregates = self._tallies.read()
        if flags != previous_flags:
            self.table.reset(_build_detail_view(aggregates, flags), seen=flags)
        else:
            payers = updates.select("platce_id").distinct()
            affected = join_lookup(
                aggregates, payers, ["platce_id"], "semi", nulls_match=True
            )
            self.table.upsert(_build_detail_view(affected, flags), removed=payers)


def _build_detail_view(aggregates: DataFrame, flags: list[str]) -> DataFrame:
    """Build the Detail view rows for the payers in `aggregates`."""
    flag_prefix = "fresh_" if "fresh_load" in flags else ""
    current = aggregates.filter("fresh") if flag_prefix else aggregates
    services = current.filter("kind = 'service'")
    if f"{flag_prefix}cancellation_without_payer" in flags:
        services = services.limit(0)
    elif f"{flag_prefix}cancellation" in flags:
        services = services.filter(filled("platce_id"))
    return (
        only_in(services, current.filter("kind = 'cancellation'"), ["platce_id"])
        .groupBy("wave_id", "platce_id")
        .agg(F.sum("rows").alias("service_rows"), sum_money("fee").alias("fee_total"))
    )
