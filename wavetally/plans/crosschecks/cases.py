"""A persisted register of services whose state conflicts with their payer's journal state.

A service's latest row for a day is flagged 'still_active' if it is active while the payer's latest
state as of that day is cancelled, and 'cut_off' if it is deactivated while the payer is not
cancelled. A case is a maximal run of days with the same finding for one service. Days without a
row do not break a run.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, lit, to_date, when

from wavetally.functions.aggregates import REPORT_ORDER
from wavetally.functions.values import filled
from wavetally.operators.grouping import earliest_by, latest_by
from wavetally.operators.joins import join_lookup
from wavetally.plans.crosschecks.states import rename_payer_key
from wavetally.plans.journal.cancellations import is_cancellation
from wavetally.sources.keyed import KeyedTable
from wavetally.vocabulary import ACTIVE, DEACTIVATED
from wavetally.workspace import materialize, scratch_scope


class DailyLog:
    """Selected columns of the latest row per key and day, tolerating late and duplicate rows."""

    def __init__(
        self, spark: SparkSession, path: str, key: str, columns: Sequence[str]
    ):
        self._key = key
        self._last_rows = partial(
            latest_by, keys=[key, "day"], columns=[*REPORT_ORDER, *columns]
        )
        self.table = KeyedTable(spark, path, [key, "day"], self._last_rows)

    def add(self, df: DataFrame) -> DataFrame:
        """Upsert a batch and return each key's earliest day in that batch as `news_from`."""
        valid = df.filter(filled(self._key, "report_date"))
        dated = valid.withColumn("day", to_date("report_date"))
        if self.table.exists:
            daily = materialize(self._last_rows(dated), "days")
            self.table.upsert(daily)
        else:
            self.table.upsert(self._last_rows(dated))
            daily = self.table.read()
        return earliest_by(daily, [self._key], "day", "news_from")

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the daily rows in one scan, optionally filtering to `keys` before deduplicating."""
        daily = self.table.read_unsettled()
        if keys is not None:
            daily = join_lookup(daily, keys, [self._key], "semi")
        if not self.table.has_changes:
            return daily
        # Each update has one row per key and day, so there are few rows per key. Partitioning by
        # the key alone lets downstream windows over its days reuse the shuffle.
        return self._last_rows(daily.repartition(self._key))


class DiscrepancyRegister:
    """The persisted `cases`, plus the narrow daily logs used to recompute them for late data."""

    def __init__(self, spark: SparkSession, path: str):
        service_columns = ["wave_id", "platce_id", "service_state"]
        self._services = DailyLog(
            spark, f"{path}/services", "service_id", service_columns
        )
        self._payers = DailyLog(spark, f"{path}/payers", "platce_id", ["stav"])
        self.cases = KeyedTable(spark, f"{path}/cases", ["service_id"])

    def merge(self, services: DataFrame, journal: DataFrame) -> None:
        """Idempotently merge new or late-arriving rows from both tables.

        A service is recomputed only if the affected days have a finding or a stored case.
        """
        with scratch_scope():
            service_updates = self._services.add(services)
            payer_updates = self._payers.add(rename_payer_key(journal))
            cancelled = materialize(
                _cancelled_periods(self._payers.read()), "cancelled"
            )
            spans = materialize(
                _service_payer_spans(self._services.table.read_unsettled(), cancelled),
                "spans",
            )
            affected = materialize(
                self._affected(spans, service_updates, payer_updates), "affected"
            )
            recomputed = _with_findings(self._services.read(affected), cancelled)
            (last_day,) = spans.agg(F.max("last_day").cast("string")).first()
            self.cases.upsert(
                _build_cases(recomputed), removed=affected, last_day=last_day
            )

    def read(self) -> DataFrame:
        """Return all cases as 'closed', 'open' or 'unreported' (the service no longer appears)."""
        last_day = lit(self.cases.progress.get("last_day")).cast("date")
        status = (
            when(filled("closed_on"), "closed")
            .when(col("last_seen") == last_day, "open")
            .otherwise("unreported")
        )
        return self.cases.read().withColumn("status", status)

    def _affected(
        self, spans: DataFrame, service_updates: DataFrame, payer_updates: DataFrame
    ) -> DataFrame:
        if not self.cases.exists:
            return spans.filter(filled("last_finding")).select("service_id").distinct()
        updated_from = col("news_from")
        services = (
            join_lookup(
                spans,
                payer_updates,
                ["platce_id"],
                "left",
                also=spans.last_day >= updated_from,
            )
            .unionByName(service_updates, allowMissingColumns=True)
            .groupBy("service_id")
            .agg(
                F.min(updated_from).alias("news_from"),
                F.max("last_finding").alias("last_finding"),
            )
            .filter(filled("news_from"))
        )
        overlaps = ~filled("closed_on") | (col("closed_on") >= updated_from)
        with_cases = join_lookup(
            services, self.cases.read(), ["service_id"], "left", also=overlaps
        )
        affected = with_cases.filter(
            (col("last_finding") >= updated_from) | filled("opened_on")
        )
        return affected.select("service_id").distinct()


def _service_payer_spans(service_days: DataFrame, cancelled: DataFrame) -> DataFrame:
    """Return the `last_day` and the `last_finding` date for each service and payer pair.

    These are used only to select services to recompute. Superseded rows can cause false positives
    but never false negatives, so the input does not need to be deduplicated.
    """
    return (
        _with_findings(service_days, cancelled)
        .groupBy("service_id", "platce_id")
        .agg(
            F.max("day").alias("last_day"),
            F.max(when(filled("finding"), col("day"))).alias("last_finding"),
        )
    )


def _next_day(key: str) -> Column:
    """Return the key's next `day`. One row per key and day keeps window partitions small."""
    return lead("day").over(Window.partitionBy(key).orderBy("day"))


def _cancelled_periods(payer_days: DataFrame) -> DataFrame:
    was_cancelled = lag(is_cancellation(), default=False).over(
        Window.partitionBy("platce_id").orderBy("day")
    )
    transitions = payer_days.withColumn(
        "turns", is_cancellation() != was_cancelled
    ).filter("turns")
    periods = transitions.withColumn("until", _next_day("platce_id")).filter(
        is_cancellation()
    )
    return periods.select("platce_id", col("day").alias("since"), "until")


def _with_findings(service_days: DataFrame, cancelled: DataFrame) -> DataFrame:
    in_period = expr("day >= since AND (until IS NULL OR day < until)")
    state = col("service_state")
    finding = when((state == ACTIVE) & filled("since"), "still_active").when(
        (state == DEACTIVATED) & filled("platce_id") & ~filled("since"), "cut_off"
    )
    joined = join_lookup(service_days, cancelled, ["platce_id"], "left", also=in_period)
    return joined.withColumn("finding", finding)


def _build_cases(service_days: DataFrame) -> DataFrame:
    window = Window.partitionBy("service_id").orderBy("day")
    finding = col("finding")
    is_start, is_end = (
        ~finding.eqNullSafe(shift("finding").over(window)) for shift in (lag, lead)
    )
    flagged = service_days.withColumns(
        {"opens": is_start, "ends": is_end, "closed_on": _next_day("service_id")}
    )
    opened_on = F.max(when(col("opens"), col("day"))).over(window)
    case_ends = flagged.withColumn("opened_on", opened_on).filter(
        col("ends") & filled("finding")
    )
    last_seen = col("day").alias("last_seen")
    return case_ends.select(
        "service_id",
        "opened_on",
        "finding",
        "wave_id",
        "platce_id",
        last_seen,
        "closed_on",
    )
