"""Daily morning runs of the service report, each diffed against the previous run.

Any scheduler can request all days up to today: runs already in the ledger are skipped and the rest
are processed in batches, so catching up on a month takes no more source scans than a single daily
run.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_add,
    explode,
    greatest,
    least,
    lit,
    make_dt_interval,
    sequence,
    to_date,
    when,
)

from wavetally.functions.dates import start_of_day, run_stamp
from wavetally.functions.values import filled
from wavetally.operators.filters import (
    Waves,
    filter_since,
    filter_state,
    filter_waves,
    parse_waves,
)
from wavetally.operators.joins import join_lookup
from wavetally.plans.reports.services import exclude_cancelled_payers
from wavetally.sources.keyed import KeyedTable
from wavetally.sources.stored import StoredTable
from wavetally.sources.tables import literal_table
from wavetally.vocabulary import DETAIL_SHEET, ONE_SIDED_SHEET, SUMMARY_SHEET
from wavetally.workspace import materialize

RUN_HOUR = 8
RUNS_PER_BATCH = 31

_DAY = timedelta(days=1)


class MorningRuns:
    """Stored daily report runs for one selection of waves, partitioned by run timestamp."""

    def __init__(
        self, spark: SparkSession, out_dir: str, waves: Waves, run_hour: int = RUN_HOUR
    ):
        self._spark = spark
        self._waves = parse_waves(waves)
        self._run_hour = run_hour
        run_time = run_stamp(start_of_day(col("run_day")) + self._since_midnight())
        self.summary = StoredTable(
            spark, f"{out_dir}/{SUMMARY_SHEET}", run_time, clustered=True
        )
        self.detail = StoredTable(
            spark, f"{out_dir}/{DETAIL_SHEET}", run_time, clustered=True
        )
        self.changes = StoredTable(spark, f"{out_dir}/{ONE_SIDED_SHEET}", run_time)
        self.ledger = KeyedTable(spark, f"{out_dir}/ledger", ["run_day"])
        self._setup = {"waves": self._waves, "run_hour": run_hour}
        if self.ledger.progress.get("setup", self._setup) != self._setup:
            raise ValueError(
                f"{out_dir} holds the runs for {self.ledger.progress['setup']}"
            )

    def finished_days(self) -> list[date]:
        """Return the dates of completed runs."""
        return [date.fromisoformat(day) for day in self.ledger.progress.get("days", [])]

    def catch_up(
        self,
        services: DataFrame,
        journal: DataFrame,
        first_day: date,
        last_day: date,
        runs_per_batch: int = RUNS_PER_BATCH,
    ) -> DataFrame:
        """Execute pending runs from `first_day` to `last_day` and return that range's ledger."""
        if last_day < first_day:
            raise ValueError("the range of days is empty")
        days = {
            first_day + offset * _DAY
            for offset in range((last_day - first_day).days + 1)
        }
        pending = sorted(days.difference(self.finished_days()))
        for start in range(0, len(pending), runs_per_batch):
            self._hold(services, journal, pending[start : start + runs_per_batch])
        return self.ledger.read().filter(col("run_day").between(first_day, last_day))

    def _hold(self, services: DataFrame, journal: DataFrame, days: list[date]) -> None:
        """Write a batch of runs, then upsert their ledger entries. A rerun overwrites both.

        The diff is recomputed for any completed run whose new predecessor is in this batch.
        """
        services, journal = (
            filter_since(df, days[0] - _DAY) for df in (services, journal)
        )
        all_days = sorted([*self.finished_days(), *days])
        predecessors = {
            day: prev_day
            for prev_day, day in pairwise(all_days)
            if {prev_day, day} & {*days}
        }
        fresh_days = self._fresh_days(services, days)
        cutoffs = {day: day if day in fresh_days else day - _DAY for day in days}
        batch_runs = self._runs(cutoffs, predecessors)
        partitions = self._parts(days)
        self.summary.replace(
            self._current_per_run(services, batch_runs, days), partitions
        )
        cancellations = self._current_per_run(filter_state(journal), batch_runs, days)
        detail = exclude_cancelled_payers(
            self.summary.read(partitions), cancellations, ["run_day"]
        )
        self.detail.replace(detail, partitions)

        if successors := predecessors.keys() - days:
            entries = self.ledger.read().filter(col("run_day").isin(*successors))
            cutoffs |= dict(entries.select("run_day", "cutoff").collect())
        runs = self._runs(cutoffs, predecessors)
        partitions = self._parts(list(cutoffs))
        previous_detail = self.detail.read(self._parts(list(predecessors.values())))
        self.changes.replace(
            _diff_consecutive_runs(previous_detail, self.detail.read(partitions), runs),
            partitions,
        )
        self.ledger.upsert(
            self._ledger_entries(runs, partitions),
            setup=self._setup,
            days=list(map(str, all_days)),
        )

    def _runs(
        self, cutoffs: dict[date, date], predecessors: dict[date, date]
    ) -> DataFrame:
        runs = [(day, cutoff, predecessors.get(day)) for day, cutoff in cutoffs.items()]
        return literal_table(
            self._spark, runs, "run_day date, cutoff date, previous_run date"
        )

    def _fresh_days(self, services: DataFrame, days: Sequence[date]) -> set[date]:
        """Return the days whose load, for any wave, had started arriving by run time."""
        date_ranges = services.select(
            self._first_run(), to_date("report_date").alias("day")
        ).distinct()
        fresh_days = _run_days(col("first_run"), col("day"), days)
        return {
            day
            for (day,) in date_ranges.select(explode(fresh_days)).distinct().collect()
        }

    def _current_per_run(
        self, df: DataFrame, runs: DataFrame, days: Sequence[date]
    ) -> DataFrame:
        """Emit the selected waves' rows once per run in which they are current (usually 1 or 2)."""
        candidate_days = _run_days(self._first_run(), date_add("report_date", 1), days)
        selected = filter_waves(df, self._waves)
        per_run = selected.select(explode(candidate_days).alias("run_day"), "*")
        # Safe to broadcast: `runs` has one row per day in this batch.
        return (
            per_run.join(broadcast(runs), "run_day")
            .filter(col("report_date") >= start_of_day(col("cutoff")))
            .drop("cutoff", "previous_run")
        )

    def _ledger_entries(self, runs: DataFrame, partitions: Sequence[str]) -> DataFrame:
        stored_rows = (
            self.changes.read(partitions)
            .select("run_day", "kind")
            .union(self.summary.read(partitions).select("run_day", lit("summary")))
            .union(self.detail.read(partitions).select("run_day", lit("detail")))
        )
        pivoted = stored_rows.groupBy("run_day").pivot(
            "kind", ["summary", "detail", "new", "missing"]
        )
        has_previous_run = filled("previous_run")
        return (
            runs.join(pivoted.count(), "run_day", "left")
            .fillna(0)
            .select(
                "run_day",
                "cutoff",
                col("summary").alias("summary_rows"),
                col("detail").alias("detail_rows"),
                when(has_previous_run, col("new")).alias("new_rows"),
                when(has_previous_run, col("missing")).alias("missing_rows"),
            )
        )

    def _first_run(self) -> Column:
        """Return the date of the first run scheduled after a row's `loaded_at`."""
        return date_add(col("loaded_at") - self._since_midnight(), 1).alias("first_run")

    def _since_midnight(self) -> Column:
        return make_dt_interval(lit(0), lit(self._run_hour))

    def _parts(self, days: Sequence[date]) -> list[str]:
        return [f"{day:%Y%m%d}_{self._run_hour:02d}0000" for day in days]


def _run_days(start: Column, end: Column, days: Sequence[date]) -> Column:
    """Return the dates from `start` to `end`, clamped to the range of `days`, or null if empty."""
    start = greatest(start, lit(days[0]))
    end = least(end, lit(days[-1]))
    return when(start <= end, sequence(start, end))


def _diff_consecutive_runs(
    previous_detail: DataFrame, detail: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return Detail rows of payers in only one of two consecutive runs, keyed by the later run."""
    # Safe to broadcast: `runs` has one row per day in this batch.
    run_pairs = broadcast(runs.filter(filled("previous_run")).drop("cutoff"))
    current = detail.join(run_pairs, "run_day", "semi")
    previous = previous_detail.withColumnRenamed("run_day", "previous_run").join(
        run_pairs, "previous_run"
    )
    candidates = current.withColumn("kind", lit("new")).unionByName(
        previous.drop("previous_run").withColumn("kind", lit("missing"))
    )
    # Find unmatched payers using only three columns first, to avoid shuffling full rows.
    keys = ["platce_id", "run_day"]
    is_new = col("kind") == "new"
    payers = candidates.groupBy(*keys).agg(
        (F.min(is_new) == F.max(is_new)).alias("one_sided")
    )
    unmatched_payers = materialize(payers.filter("one_sided"), "payers")
    return join_lookup(candidates, unmatched_payers, keys, "semi", nulls_match=True)
