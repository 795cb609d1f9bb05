"""Source tables, stored as files or directories named `<table>.parquet` in one data directory."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from wavetally.sources.files import SharedPath

SERVICE_SCHEMA = (
    "report_id bigint, report_date timestamp_ntz, loaded_at timestamp_ntz, wave_id bigint, "
    "platce_id bigint, cu_ref_no string, ca_ref_no string, service_id bigint, replaces_id bigint, "
    "service_type string, service_state string, status_reason string, tariff string, "
    "fee decimal(12,2), note string, zavaznost bigint, pocet_dalsich bigint"
)
JOURNAL_SCHEMA = (
    "report_id bigint, report_date timestamp_ntz, loaded_at timestamp_ntz, wave_id bigint, "
    "id_platce bigint, cu_ref_no string, ca_ref_no string, stav string"
)
FILE_SCHEMA = (
    "folder string, file_name string, modified_at timestamp_ntz, file_bytes binary"
)

SERVICES = "service_snapshots"
JOURNAL = "payer_journal"
JOURNAL_LINES = "journal_lines"
OLD_EXPORT = "detail_old"
NEW_EXPORT = "detail_new"
REVIEWS = "reviewed_pairs"
WORKBOOK_FILES = "workbook_files"
WAVES = "migration_waves"
REQUESTS = "report_requests"

STREAM_SCHEMAS = {
    SERVICES: SERVICE_SCHEMA,
    JOURNAL: JOURNAL_SCHEMA,
    WORKBOOK_FILES: FILE_SCHEMA,
}

# Process a backlog in micro-batches of this size, so that a failure never reprocesses all of it.
STREAM_BATCH_BYTES = 256 << 30

# Copied files may keep their original modification time, so effectively disable the age limit.
MAX_FILE_AGE = "36500d"


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a source table, inferring the schema from its files so added columns pass through."""
    return spark.read.parquet(table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read multiple source tables and return them in the given order."""
    return [read_table(spark, data_dir, table) for table in tables]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    batch_bytes: int = STREAM_BATCH_BYTES,
) -> DataFrame:
    """Read a source table as a stream of its existing and newly arriving files.

    The stream has the declared schema, even with partition directories such as `report_day=`.
    """
    reader = spark.readStream.schema(STREAM_SCHEMAS[table]).options(
        maxBytesPerTrigger=batch_bytes,
        maxFileAge=MAX_FILE_AGE,
        recursiveFileLookup=True,
    )
    # The streaming file source accepts a single file only if its path is a glob pattern.
    is_folder = SharedPath(spark, table_path(data_dir, table)).is_folder()
    return reader.parquet(
        table_path(data_dir, table if is_folder else "{" + table + "}")
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals in the query plan, avoiding a Python worker."""
    records = array(*(struct(*map(lit, row)) for row in rows))
    return spark.range(0, 1, 1, 1).select(
        inline(records.cast(f"array<struct<{schema}>>"))
    )
