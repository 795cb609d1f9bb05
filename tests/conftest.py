import os
from functools import partial
from pathlib import Path

import duckdb
import pytest

from tests.by_hand import query_lines
from tests.odd_rows import write_tables_with_edge_cases
from tests.workbook_support import read_workbook
from wavetally.session import build_session

# The inputs are tiny, so code compilation and file checksums would dominate the run time.
FAST_STARTUP_CONFIG = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g"
    ),
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # A time zone with DST exposes accidental conversions of timezone-naive timestamps.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            **FAST_STARTUP_CONFIG,
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def by_hand(spark, data_root, tmp_path):
    """A callable that runs a built-in query on the given rows and returns sorted result lines."""
    return partial(query_lines, spark, data_root / "sf0.001", tmp_path)


@pytest.fixture(scope="session")
def data_dir(data_root, tmp_path_factory) -> str:
    """Directory of the smallest sample tables, extended with edge-case rows."""
    tables_dir = tmp_path_factory.mktemp("tables")
    write_tables_with_edge_cases(data_root / "sf0.001", tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    """Directory of tables large enough to evaluate estimates and models."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def duck(data_dir):
    return _create_duckdb_views(data_dir)


@pytest.fixture(scope="session")
def large_duck(large_dir):
    return _create_duckdb_views(large_dir)


@pytest.fixture(scope="session")
def embedded_database(spark, tmp_path_factory) -> str:
    """JDBC URL of an in-memory Derby database embedded in the driver JVM, with no server."""
    log_path = tmp_path_factory.mktemp("derby") / "derby.log"
    spark._jvm.java.lang.System.setProperty("derby.stream.error.file", str(log_path))
    return "jdbc:derby:memory:tests;create=true"


@pytest.fixture(scope="session")
def archive_dir(data_root) -> str:
    """Directory of tables whose workbook archive covers most error types."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_workbooks(archive_dir) -> dict[tuple[str, str], bytes]:
    files = _create_duckdb_views(archive_dir).sql(
        "SELECT folder, file_name, file_bytes FROM workbook_files"
    )
    return {
        (folder, name): content
        for folder, name, content in sorted(files.fetchall())
        if name.lower().endswith((".xls", ".xlsx"))
    }


@pytest.fixture(scope="session")
def sample_sheets(sample_workbooks) -> dict[tuple[str, str], list[list]]:
    """Rows of each readable Detail sheet, parsed by the test suite's reference reader."""
    workbooks = {
        file_key: read_workbook(content)
        for file_key, content in sample_workbooks.items()
    }
    return {
        file_key: sheets["Detail"]
        for file_key, sheets in workbooks.items()
        if "Detail" in sheets
    }


def _create_duckdb_views(tables_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_path in Path(tables_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection
