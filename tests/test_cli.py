"""End-to-end tests for each CLI command, from arguments to output files."""

from pathlib import Path

import pytest

from tests.support import service
from tests.workbook_support import read_workbook, build_workbook
from wavetally.cli import main
from wavetally.sources.stored import StoredTable

WAVES_ARG = "--waves 202602160001,202603020001"


@pytest.fixture
def run(spark, data_root, tmp_path, capsys):
    """Provide a CLI runner that expands {data} and {tmp} to directories and returns the printed path."""

    def run_command(command: str) -> Path:
        main(
            [
                arg.format(data=data_root / "sf0.001", tmp=tmp_path)
                for arg in command.split()
            ]
        )
        return Path(capsys.readouterr().out.strip())

    return run_command


def test_service_report_supports_xlsx_output(run):
    command = (
        "service-report --data {data} --as-of 15-03-2026 --out {tmp} --format xlsx"
    )
    output_dir = run(f"{command} {WAVES_ARG}")
    workbook = read_workbook((output_dir / f"{output_dir.name}.xlsx").read_bytes())
    assert list(workbook) == ["Detail", "Souhrn", "SQL_dotazy"]
    assert 1 < len(workbook["Detail"]) < len(workbook["Souhrn"])


def test_single_comparison_requires_exactly_two_workbooks(run, tmp_path):
    (tmp_path / "in").mkdir()
    command = "compare-folders {tmp}/in --single --out {tmp}/out"
    (tmp_path / "in" / "a.xlsx").write_bytes(build_workbook(["PLATCE_ID"], [1]))
    with pytest.raises(ValueError, match="expected 2 workbooks"):
        run(command)

    (tmp_path / "in" / "b.xlsx").write_bytes(build_workbook(["PLATCE_ID"], [2]))
    [report_path] = run(command).rglob("*.xlsx")
    unmatched_rows = read_workbook(report_path.read_bytes())["Nové_Chybějící"]
    assert unmatched_rows[1:] == [[1, "a.xlsx"], [2, "b.xlsx"]]


def test_compare_workbooks_respects_argument_order(run, tmp_path):
    (tmp_path / "z.xlsx").write_bytes(build_workbook(["PLATCE_ID", "FEE"], [1, 10]))
    (tmp_path / "a.xlsx").write_bytes(build_workbook(["PLATCE_ID", "FEE"], [1, 20]))
    (tmp_path / "no_key.xlsx").write_bytes(build_workbook(["FEE"], [20]))

    [report_path] = run(
        "compare-workbooks {tmp}/z.xlsx {tmp}/a.xlsx --out {tmp}/out"
    ).rglob("*.xlsx")
    changes = read_workbook(report_path.read_bytes())["Rozdíly"]
    assert [row[3:] for row in changes] == [
        ["Sloupec", "z.xlsx", "a.xlsx"],
        ["FEE", 10, 20],
    ]
    with pytest.raises(ValueError, match="unreadable"):
        run("compare-workbooks {tmp}/z.xlsx {tmp}/no_key.xlsx --out {tmp}/out")


def test_ingest_journal_populates_journal_and_cancellations_tables(
    spark, run, tmp_path
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("header\n1;;;7;16-03-2026;storno\n")
    store_dir = run("ingest-journal {tmp}/in --data {data} --store {tmp}/store")
    for table_name in ("journal", "cancellations"):
        assert (
            StoredTable(spark, str(store_dir / table_name))
            .read()
            .filter("id_platce = 1")
            .count()
            == 1
        )


@pytest.mark.parametrize(
    ("line", "made"),
    [
        ("wave-catalog --out {tmp}", "waves.txt"),
        ("wave-workbooks --as-of 15-03-2026 --out {tmp}", "202602160001/*.xlsx"),
        ("sign-off {data}/detail_new.parquet --out {tmp}", "totals/*.parquet"),
        ("history-csv --out {tmp}", "wave=202602160001/*.csv"),
        ("query wave_moves --out {tmp} --format csv", "result/*.csv"),
        (
            "watch live-detail --as-of 15-03-2026 --store {tmp} " + WAVES_ARG,
            "view/versions/*.json",
        ),
        (
            "morning-runs --first 02-03-2026 --until 03-03-2026 --store {tmp} "
            + WAVES_ARG,
            "*=20260303_080000",
        ),
        *(
            (f"{job} --first 02-03-2026 --last 03-03-2026 --store {{tmp}}", output_glob)
            for job, output_glob in {
                "store-snapshots": "*=2026-03-03.stored",
                "store-detail": "*=2026-03-03.202602160001",
                "store-changes": "*=2026-03-03",
                "merge-discrepancies": "cases/versions/*.json",
                "merge-arrivals": "history/versions/data",
            }.items()
        ),
    ],
    ids=lambda text: text.split()[0],
)
def test_job_on_source_tables_writes_expected_files(run, tmp_path, line, made):
    run(line + " --data {data}")
    assert list(tmp_path.rglob(made))


def test_exits_on_invalid_arguments(run):
    with pytest.raises(SystemExit):
        run("service-report --data {data} --waves , --out {tmp}")
