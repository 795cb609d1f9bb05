"""Tests that streams match the batch result regardless of micro-batch boundaries or restarts."""

import random
from datetime import date
from pathlib import Path
from uuid import uuid4

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    Interrupted,
    to_multiset,
    entry,
    create_journal_df,
    service,
    create_services_df,
    values,
)
from tests.workbook_support import build_workbook
from wavetally.presets import REPORT_DAY, REPORT_WAVES
from wavetally.sources.tables import JOURNAL, SERVICES, stream_table, table_path
from wavetally.sources.trees import WatchedTree
from wavetally.streaming import queries
from wavetally.streaming.alerts import CancellationAlerts
from wavetally.streaming.journal import FirstCancellations, PayerStates
from wavetally.streaming.live_detail import LiveDetail
from wavetally.streaming.load_monitor import LoadMonitor
from wavetally.streaming.snapshot_diff import SnapshotDiff
from wavetally.streaming.workbook_inbox import WorkbookInbox


class Feed:
    """Test harness that writes files to source tables and restarts the job for each run."""

    def __init__(self, spark, folder: Path, tables: list[str], job_type, *options):
        self.spark = spark
        self.folder = str(folder)
        self.tables = tables
        self.new_job = lambda: job_type(spark, f"{folder}/job", *options)
        for table in tables:
            Path(table_path(self.folder, table)).mkdir()

    def deliver(self, table: str, rows, subfolder: str = "") -> "Feed":
        staging_path = Path(table_path(self.folder, table), subfolder, "_incomplete")
        staging_path.parent.mkdir(exist_ok=True)
        pq.write_table(rows, staging_path)
        staging_path.rename(staging_path.with_name(f"{uuid4().hex}.parquet"))
        return self

    def deliver_by_day(self, table: str, rows) -> None:
        days = pc.strftime(rows["report_date"], "%Y-%m-%d").fill_null(
            "__HIVE_DEFAULT_PARTITION__"
        )
        for day in days.unique():
            self.deliver(table, rows.filter(pc.equal(days, day)), f"report_day={day}")

    def run(self, job=None):
        sources = (
            stream_table(self.spark, self.folder, table) for table in self.tables
        )
        return (job or self.new_job()).catch_up(*sources)

    def run_until_stopped(self, after_commit: bool) -> None:
        """Inject a failure just before or after the table commit, so the batch is replayed."""
        job = self.new_job()
        original_publish = job.table._publish

        def failing_publish(*args):
            if after_commit:
                original_publish(*args)
            raise Interrupted

        job.table._publish = failing_publish
        with pytest.raises(StreamingQueryException, match="Interrupted"):
            self.run(job)


parametrize_table_streams = pytest.mark.parametrize(
    ("query", "tables", "job"),
    [
        (
            queries.stream_first_cancellation,
            [JOURNAL],
            (FirstCancellations, REPORT_WAVES),
        ),
        (queries.stream_payer_state, [JOURNAL], (PayerStates,)),
        (queries.stream_snapshot_diff, [SERVICES], (SnapshotDiff,)),
        (queries.stream_load_monitor, [SERVICES], (LoadMonitor,)),
        (
            queries.stream_cancellation_alerts,
            [SERVICES, JOURNAL],
            (CancellationAlerts,),
        ),
        (
            queries.stream_service_detail,
            [SERVICES, JOURNAL],
            (LiveDetail, REPORT_WAVES, REPORT_DAY),
        ),
    ],
)


def test_running_job_processes_backlog_in_batches_then_new_files(spark, tmp_path):
    feed = Feed(spark, tmp_path, [JOURNAL], PayerStates)
    for row in (entry(1, 7, "03-02", "hotovo"), entry(1, 7, "03-01", "storno")):
        feed.deliver(JOURNAL, create_journal_df(spark, row).toArrow())
    job = feed.new_job()
    query = job.start(
        stream_table(spark, feed.folder, JOURNAL, batch_bytes=1), every="1 second"
    )
    try:
        query.processAllAvailable()
        feed.deliver(
            JOURNAL, create_journal_df(spark, entry(2, 7, "03-01", None)).toArrow()
        )
        query.processAllAvailable()
    finally:
        query.stop()

    states = job.table.read().select("id_platce", "stav", "ever_cancelled")
    assert to_multiset(states) == to_multiset([(1, "hotovo", True), (2, None, False)])
    assert job.table.version == 3


def test_late_snapshot_updates_next_day_diff_and_correction_clears_both(
    spark, tmp_path
):
    feed = Feed(spark, tmp_path, [SERVICES], SnapshotDiff)

    def ingest_and_get_changed_days(tariff: str, *days: int) -> list[int]:
        rows = (
            service(1, 7, f"03-0{day}", service_id=1, tariff=tariff) for day in days
        )
        change_log = feed.deliver(
            SERVICES, create_services_df(spark, *rows).toArrow()
        ).run()
        return [day.day for day in values(change_log, "report_day")]

    assert ingest_and_get_changed_days("a", 1) == []
    assert ingest_and_get_changed_days("a", 3, 4, 5, 6, 7) == []
    assert ingest_and_get_changed_days("b", 2, 7) == [2, 3, 7]
    assert ingest_and_get_changed_days("a", 2) == [7]


def test_live_detail_tracks_cancellations_and_cutoff(spark, tmp_path):
    feed = Feed(
        spark, tmp_path, [SERVICES, JOURNAL], LiveDetail, "7", date(2026, 3, 15)
    )

    def ingest_and_get_payers(table: str, df) -> list:
        return values(feed.deliver(table, df.toArrow()).run(), "platce_id")

    fallback_day_df = create_services_df(
        spark, *(service(payer, 7, "03-14") for payer in (1, 2, None))
    )
    assert ingest_and_get_payers(SERVICES, fallback_day_df) == [1, 2, None]
    assert ingest_and_get_payers(
        JOURNAL, create_journal_df(spark, entry(2, 7, "03-14"))
    ) == [1]
    assert (
        ingest_and_get_payers(
            SERVICES, create_services_df(spark, service(9, 8, "03-15"))
        )
        == []
    )
    assert ingest_and_get_payers(
        SERVICES, create_services_df(spark, service(2, 7, "03-15"))
    ) == [2]
    assert ingest_and_get_payers(
        JOURNAL, create_journal_df(spark, entry(5, 7, "03-15"))
    ) == [2]
    assert (
        ingest_and_get_payers(JOURNAL, create_journal_df(spark, entry(2, 7, "03-15")))
        == []
    )
    assert feed.new_job().table.last_written == ["changes"]
    with pytest.raises(ValueError, match="other parameters"):
        feed.run(LiveDetail(spark, f"{tmp_path}/job", "7", date(2026, 3, 16)))


def test_alert_window_bounds_are_inclusive(spark, tmp_path):
    times = [
        "03-05 09:59:59.999999",
        "03-05 10:00",
        "03-07 10:00",
        "03-07 10:00:00.000001",
    ]
    rows = (
        service(1, 7, ts, service_id=i, service_state="ACTIVE")
        for i, ts in enumerate(times)
    )
    feed = Feed(spark, tmp_path, [SERVICES, JOURNAL], CancellationAlerts)
    assert (
        feed.deliver(SERVICES, create_services_df(spark, *rows).toArrow())
        .run()
        .isEmpty()
    )

    alerts = feed.deliver(
        JOURNAL, create_journal_df(spark, entry(1, 8, "03-05 10:00")).toArrow()
    ).run()
    assert values(alerts, "service_id") == [1, 2]


def test_late_arriving_export_updates_next_export_diff(spark, tmp_path):
    inbox = tmp_path / "inbox"
    (inbox / "f").mkdir(parents=True)

    def ingest_files(**files: bytes):
        for name, content in files.items():
            (inbox / "f" / f"{name}.xlsx").write_bytes(content)
        job = WorkbookInbox(spark, str(tmp_path / "job"))
        files = WatchedTree(spark, str(inbox), str(tmp_path / "arrivals")).stream()
        return to_multiset(job.catch_up(files).drop("folder"))

    def build_export(*payers) -> bytes:
        return build_workbook(
            ["PLATCE_ID", "NOTE"], *([payer, "x"] for payer in payers)
        )

    first_row = ("a.xlsx", 2, None, None, None)
    assert ingest_files(
        a=build_export(1, 1.0, 2, None), c=build_export(2, 3, "1"), lock=b"-"
    ) == to_multiset([first_row, ("c.xlsx", 3, "a.xlsx", 2, 1)])
    assert ingest_files(
        b=build_export(), bb=build_workbook(["platce_id"], [1])
    ) == to_multiset(
        [first_row, ("b.xlsx", 0, "a.xlsx", 0, 2), ("c.xlsx", 3, "b.xlsx", 3, 0)]
    )
    unreadable = WorkbookInbox(spark, str(tmp_path / "job")).unreadable()
    assert values(unreadable, "file_name") == ["bb.xlsx", "lock.xlsx"]


def test_workbook_inbox_matches_reference_result_on_sample_archive(
    spark, archive_dir, sample_sheets
):
    expected, prev_by_folder = [], {}
    for (folder, name), (headers, *rows) in sample_sheets.items():
        if "PLATCE_ID" in headers:
            payers = {row[headers.index("PLATCE_ID")] for row in rows} - {None}
            prev_file, prev_payers = prev_by_folder.get(folder, (None, None))
            changes = (
                (len(payers - prev_payers), len(prev_payers - payers))
                if prev_file
                else (None, None)
            )
            expected.append((folder, name, len(payers), prev_file, *changes))
            prev_by_folder[folder] = name, payers
    assert to_multiset(
        queries.stream_workbook_inbox(spark, archive_dir)
    ) == to_multiset(expected)
