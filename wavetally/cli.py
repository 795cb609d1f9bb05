"""Command-line interface. Each job prints its output path and exits non-zero on any error."""

import inspect
import tomllib
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wavetally.catalog import get_builtin_queries
from wavetally.functions.dates import STRFTIME_DAY
from wavetally.operators.columns import TABLE_METADATA_RULES, IgnoreRules
from wavetally.operators.filters import filter_days, parse_waves
from wavetally.plans.crosschecks.cases import DiscrepancyRegister
from wavetally.plans.crosschecks.signoff import save_signoff
from wavetally.plans.exports import PAYER_KEY, comparison
from wavetally.plans.loads import current_services, journal_files
from wavetally.plans.loads.history import ServiceHistory
from wavetally.plans.loads.snapshot_store import SnapshotStore
from wavetally.plans.reports import backfill, cancellations, handover, services
from wavetally.plans.reports.from_database import DatabaseReports
from wavetally.plans.reports.morning_runs import RUN_HOUR, MorningRuns
from wavetally.plans.snapshots import changes
from wavetally.plans.workbooks import archive, folders
from wavetally.plans.workbooks.manifest import ArchiveManifest
from wavetally.session import build_session
from wavetally.sources.jdbc import Database, jdbc_scan
from wavetally.sources.reports import REPORT_FORMATS, write_report
from wavetally.sources.tables import JOURNAL, SERVICES, WAVES, read_table, stream_table
from wavetally.sources.text_files import read_lines
from wavetally.sources.trees import WatchedTree, list_tree
from wavetally.sources.workbooks import list_workbooks
from wavetally.streaming.alerts import CancellationAlerts
from wavetally.streaming.journal import FirstCancellations, PayerStates
from wavetally.streaming.live_detail import LiveDetail
from wavetally.streaming.load_monitor import LoadMonitor
from wavetally.streaming.snapshot_diff import SnapshotDiff
from wavetally.streaming.workbook_inbox import WorkbookInbox

Command = Callable[[SparkSession, Namespace], str]

# Stream name -> (job class, constructor options, source tables).
_STREAMS = {
    "first-cancellations": (FirstCancellations, ["waves"], [JOURNAL]),
    "payer-states": (PayerStates, [], [JOURNAL]),
    "snapshot-diff": (SnapshotDiff, [], [SERVICES]),
    "live-detail": (LiveDetail, ["waves", "as_of"], [SERVICES, JOURNAL]),
    "load-monitor": (LoadMonitor, [], [SERVICES]),
    "alerts": (CancellationAlerts, [], [SERVICES, JOURNAL]),
}


def day(text: str) -> date:
    """Parse a dd-MM-yyyy date argument."""
    return datetime.strptime(text, STRFTIME_DAY).date()


def _load_database_config(args: Namespace) -> tuple[Database, dict] | None:
    """Load connection and table settings from a TOML file, or return None for a data directory."""
    if not args.data.endswith(".toml"):
        return None
    settings = tomllib.loads(Path(args.data).read_text(encoding="utf-8"))
    return Database(**settings.pop("connection")), settings


def _read_source_table(spark: SparkSession, args: Namespace, table: str) -> DataFrame:
    """Read a source table from a data directory, or over JDBC with lowercased column names."""
    if not (db_config := _load_database_config(args)):
        return read_table(spark, args.data, table)
    database, tables = db_config
    df = jdbc_scan(spark, database, **tables[table])
    return df.toDF(*map(str.lower, df.columns))


def _build_ignore_rules(args: Namespace) -> IgnoreRules:
    return IgnoreRules(tuple(args.ignore), tuple(args.ignore_containing))


def _read_services_and_journal(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    return [_read_source_table(spark, args, table) for table in (SERVICES, JOURNAL)]


def service_report(spark: SparkSession, args: Namespace) -> str:
    """Write the current service rows for the given waves, with and without cancelled payers."""
    if db_config := _load_database_config(args):
        reports = DatabaseReports(spark, *db_config)
        return reports.save_service_report(
            args.waves, args.as_of, args.out, None, args.format
        ).path
    return services.save_service_report(
        *_read_services_and_journal(spark, args),
        args.waves,
        args.as_of,
        args.out,
        file_format=args.format,
    ).path


def cancellation_report(spark: SparkSession, args: Namespace) -> str:
    """Write the cancelled accounts for the given waves, oldest cancellation first."""
    if db_config := _load_database_config(args):
        reports = DatabaseReports(spark, *db_config)
        return reports.save_cancellation_report(args.waves, args.out, None, args.format)
    return cancellations.save_cancellation_report(
        _read_source_table(spark, args, JOURNAL),
        args.waves,
        args.out,
        file_format=args.format,
    )


def wave_catalog(spark: SparkSession, args: Namespace) -> str:
    """Export the list of waves as a text file."""
    return handover.export_wave_catalog(
        _read_source_table(spark, args, WAVES), args.out
    )


def wave_workbooks(spark: SparkSession, args: Namespace) -> str:
    """Export service report workbooks for each wave."""
    return handover.export_wave_workbooks(
        *_read_services_and_journal(spark, args), args.as_of, args.out
    )


def history_csv(spark: SparkSession, args: Namespace) -> str:
    """Export all service rows as CSV files, partitioned by wave."""
    return handover.export_service_history(
        _read_source_table(spark, args, SERVICES), args.out
    )


def morning_runs(spark: SparkSession, args: Namespace) -> str:
    """Run the morning reports for dates in the range that are not yet in the run ledger."""
    runs = MorningRuns(spark, args.store, args.waves)
    runs.catch_up(*_read_services_and_journal(spark, args), args.first, args.until)
    return args.store


def compare_exports(spark: SparkSession, args: Namespace) -> str:
    """Compare two Parquet exports, or two saved service reports of any format."""
    rules = args.keys, _build_ignore_rules(args), args.strict
    return comparison.compare_exports(
        spark, args.old, args.new, args.out, *rules, file_format=args.format
    ).path


def compare_workbooks(spark: SparkSession, args: Namespace) -> str:
    """Compare the Detail sheets of two workbooks."""
    return folders.compare_workbook_pair(
        spark, args.old, args.new, args.out, args.keys, _build_ignore_rules(args)
    )


def compare_folders(spark: SparkSession, args: Namespace) -> str:
    """Compare the workbook pair in a directory and, recursively, in each subdirectory."""
    if args.single:
        list_workbooks(list_tree(spark, args.folder, args.skip), expect=2)
    return folders.compare_folder_tree(spark, args.folder, args.out, skip=args.skip)


def ingest_workbooks(spark: SparkSession, args: Namespace) -> str:
    """Load the Detail sheets of the workbooks in a directory tree into one table."""
    return archive.ingest_archive(list_tree(spark, args.folder, args.skip), args.out)


def scan_archive(spark: SparkSession, args: Namespace) -> str:
    """Record file checksums and the files added, modified or removed since the last scan."""
    ArchiveManifest(spark, args.store).scan(list_tree(spark, args.folder, args.skip))
    return args.store


def sign_off(spark: SparkSession, args: Namespace) -> str:
    """Write the outcome for each payer in the last pre-migration export."""
    snapshots_df, journal_df = _read_services_and_journal(spark, args)
    plan_df = comparison.read_export(spark, args.plan)
    return save_signoff(
        plan_df, journal_df, snapshots_df, args.out, file_format=args.format
    )


def ingest_journal(spark: SparkSession, args: Namespace) -> str:
    """Ingest journal text files into the journal and first-cancellation stores."""
    journal_df = _read_source_table(spark, args, JOURNAL)
    lines_df = read_lines(spark, args.folder, args.skip)
    journal_store = journal_files.JournalStore(spark, args.store)
    journal_store.start_from(journal_df)
    journal_store.ingest(lines_df)
    cancellation_store = journal_files.cancellation_store(
        spark, f"{args.store}/cancellations"
    )
    if not cancellation_store.exists:
        journal_files.merge_cancellations(journal_df, cancellation_store)
    journal_files.merge_cancellations(
        journal_files.parse_lines(lines_df), cancellation_store
    )
    return args.store


def store_snapshots(spark: SparkSession, args: Namespace) -> str:
    """Validate and store the service rows for a range of report dates."""
    snapshots_df = filter_days(
        _read_source_table(spark, args, SERVICES), args.first, args.last
    )
    SnapshotStore(spark, args.store).load(
        snapshots_df, _read_source_table(spark, args, WAVES)
    )
    return args.store


def store_detail(spark: SparkSession, args: Namespace) -> str:
    """Backfill each wave's Detail sheet for a range of report dates."""
    sources = (
        filter_days(df, args.first, args.last)
        for df in _read_services_and_journal(spark, args)
    )
    backfill.backfill_detail(*sources, backfill.detail_store(spark, args.store))
    return args.store


def store_changes(spark: SparkSession, args: Namespace) -> str:
    """Store the changes between consecutive snapshots for a range of report dates."""
    snapshots_df = filter_days(
        _read_source_table(spark, args, SERVICES), args.first, args.last
    )
    changes.store_change_log(snapshots_df, changes.change_log_store(spark, args.store))
    return args.store


def merge_arrivals(spark: SparkSession, args: Namespace) -> str:
    """Upsert the service rows loaded in a date range into the current and history tables."""
    batch_df = filter_days(
        _read_source_table(spark, args, SERVICES), args.first, args.last, "loaded_at"
    )
    current_store = current_services.current_services_store(
        spark, f"{args.store}/current"
    )
    current_services.upsert_by_arrival(batch_df, current_store)
    ServiceHistory(spark, f"{args.store}/history").merge(batch_df)
    return args.store


def merge_discrepancies(spark: SparkSession, args: Namespace) -> str:
    """Update the service discrepancy register with the rows loaded in a date range."""
    sources = _read_services_and_journal(spark, args)
    batches = (filter_days(df, args.first, args.last, "loaded_at") for df in sources)
    DiscrepancyRegister(spark, args.store).merge(*batches)
    return args.store


def watch(spark: SparkSession, args: Namespace) -> str:
    """Run a streaming job that updates a stored table as new source files arrive."""
    job_class, options, tables = _STREAMS[args.stream]
    job = job_class(
        spark, args.store, **{name: getattr(args, name) for name in options}
    )
    sources = (stream_table(spark, args.data, table) for table in tables)
    job.start(*sources, every=args.every).awaitTermination()
    return args.store


def watch_inbox(spark: SparkSession, args: Namespace) -> str:
    """Watch a directory tree and compare each new workbook with the previous one."""
    tree = WatchedTree(spark, args.folder, f"{args.store}/arrivals", args.skip)
    streaming_query = WorkbookInbox(spark, args.store).start(
        tree.stream(), every=args.every
    )
    if args.every:
        interval_sql = (
            "SELECT unix_seconds(timestamp_seconds(0) + CAST(:every AS INTERVAL))"
        )
        poll_seconds = max(spark.sql(interval_sql, {"every": args.every}).first()[0], 1)
        while not streaming_query.awaitTermination(poll_seconds):
            tree.look()
    streaming_query.awaitTermination()
    return args.store


def query(spark: SparkSession, args: Namespace) -> str:
    """Run a built-in query and write its result."""
    result_df = get_builtin_queries()[args.name](spark, args.data)
    return write_report(
        {"result": result_df}, args.out, args.name, file_format=args.format
    )


_COMMANDS: dict[Command, str] = {
    service_report: "--data --waves --as-of --out --format",
    cancellation_report: "--data --waves --out --format",
    wave_catalog: "--data --out",
    wave_workbooks: "--data --as-of --out",
    history_csv: "--data --out",
    morning_runs: "--data --waves --first --until --store",
    compare_exports: "old new --keys --ignore --ignore-containing --strict --out --format",
    compare_workbooks: "old new --keys --ignore --ignore-containing --out",
    compare_folders: "folder --skip --single --out",
    ingest_workbooks: "folder --skip --out",
    scan_archive: "folder --skip --store",
    sign_off: "plan --data --out --format",
    ingest_journal: "folder --skip --data --store",
    store_snapshots: "--data --first --last --store",
    store_detail: "--data --first --last --store",
    store_changes: "--data --first --last --store",
    merge_arrivals: "--data --first --last --store",
    merge_discrepancies: "--data --first --last --store",
    watch: "stream --data --waves --as-of --store --every",
    watch_inbox: "folder --skip --store --every",
    query: "name --data --out --format",
}


def _get_argument_specs() -> dict[str, dict]:
    date_spec = {"type": day, "default": date.today(), "metavar": "DD-MM-YYYY"}
    last_due_date = (datetime.now() - timedelta(hours=RUN_HOUR)).date()
    return {
        "old": {"help": "the earlier export"},
        "new": {"help": "the later export"},
        "folder": {"help": "the folder with the input files"},
        "plan": {"help": "the last export before the migration"},
        "stream": {"choices": list(_STREAMS)},
        "name": {
            "choices": sorted(get_builtin_queries()),
            "metavar": "name",
            "help": "%(choices)s",
        },
        "--data": {
            "required": True,
            "help": "a data folder, or a database's TOML file",
        },
        "--out": {
            "required": True,
            "help": "the folder for the result; earlier runs stay",
        },
        "--store": {
            "required": True,
            "help": "the job's own folder, kept from run to run",
        },
        "--format": {"choices": REPORT_FORMATS, "default": "parquet"},
        "--waves": {
            "type": parse_waves,
            "default": [],
            "help": "comma-separated wave ids",
        },
        "--as-of": {**date_spec, "help": "the day of the report; by default today"},
        "--first": {**date_spec, "help": "the first day; by default today"},
        "--last": {**date_spec, "help": "the last day; by default today"},
        "--until": {
            **date_spec,
            "default": last_due_date,
            "help": "by default the last run now due",
        },
        "--keys": {
            "nargs": "+",
            "default": PAYER_KEY,
            "help": "the columns that pair rows",
        },
        "--ignore": {
            "nargs": "*",
            "default": TABLE_METADATA_RULES.names,
            "metavar": "COLUMN",
        },
        "--ignore-containing": {"nargs": "*", "default": TABLE_METADATA_RULES.contains},
        "--skip": {
            "metavar": "PATTERN",
            "help": "names to pass over, such as half-copied files",
        },
        "--strict": {"action": "store_true", "help": "fail if a shared key repeats"},
        "--single": {
            "action": "store_true",
            "help": "fail unless there are just two workbooks",
        },
        "--every": {
            "help": "keep running and look for files this often, such as '5 minutes'"
        },
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = ArgumentParser(
        prog="wavetally", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    arg_specs = _get_argument_specs()
    for command, arg_names in _COMMANDS.items():
        help_text = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        for name in arg_names.split():
            subparser.add_argument(name, **arg_specs[name])
    args = parser.parse_args(argv)
    print(args.command(build_session(), args))
