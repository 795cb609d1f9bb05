"""Tests for reading and writing workbooks and listing an archive's contents."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.types import DataType

from tests.support import (
    at,
    to_multiset,
    entry,
    create_journal_df,
    service,
    create_services_df,
    table,
)
from tests.workbook_support import (
    build_workbook_from_xml,
    read_workbook,
    format_report_value,
    build_workbook,
)
from wavetally.plans.reports import handover
from wavetally.plans.reports.queries import wave_workbooks_export
from wavetally.sources import queries as source_queries
from wavetally.sources.tables import FILE_SCHEMA
from wavetally.sources.trees import list_tree
from wavetally.sources.workbooks import list_workbooks, read_sheets


def create_files_df(spark, **contents: bytes):
    rows = [
        ("f", f"{name}.xlsx", at("03-01"), content)
        for name, content in contents.items()
    ]
    return table(spark, FILE_SCHEMA, rows)


def test_read_sheets_parses_all_cell_types(spark):
    shared_strings = "<si><t>A</t></si><si><r><t> ri</t></r><r><t>ch_x000D_</t></r><rPh><t>no</t></rPh></si>"
    cases = {
        't="s"><v>1</v>': ("text", " rich\r"),
        't="inlineStr"><is><t>007</t></is>': ("text", "007"),
        't="str"><f>A1</f><v>NA</v>': ("text", "NA"),
        't="b"><v>0</v>': ("boolean", "false"),
        "><v>3.4950E2</v>": ("number", "349.5"),
        "><v>9007199254740993.0</v>": ("number", "9007199254740993"),
        's="3"><v>-0.0</v>': ("number", "0"),
        's="1"><v>46096</v>': ("date", "2026-03-15 00:00:00"),
        's="2"><v>46089.1041666</v>': ("date", "2026-03-08 02:30:00"),
        't="e"><v>#N/A</v>': None,
    }
    rows_xml = '<row r="1"><c r="AB1" t="s"><v>0</v></c></row>' + "".join(
        f'<row r="{row_no}"><c r="AB{row_no}" {cell}</c></row>'
        for row_no, cell in enumerate(cases, 5)
    )
    cells = read_sheets(
        create_files_df(spark, a=build_workbook_from_xml(rows_xml, shared_strings))
    )
    expected = [
        (row_no, "A", *cell) for row_no, cell in enumerate(cases.values(), 5) if cell
    ]
    assert to_multiset(cells.drop("folder", "file_name")) == to_multiset(expected)


def test_read_sheets_supports_1904_date_system(spark):
    rows_xml = '<row><c t="str"><v>A</v></c></row><row><c s="1"><v>1</v></c></row>'
    content = build_workbook_from_xml(rows_xml, options='<workbookPr date1904="1"/>')
    assert (
        read_sheets(create_files_df(spark, a=content)).first().value
        == "1904-01-02 00:00:00"
    )


def test_schema_matches_first_header_case_insensitively_and_nulls_type_mismatches(
    spark,
):
    content = build_workbook(
        ["Fee", "FEE", "id", "other", "day"],
        [1.005, 2, 3, None, at("03-15 23:00")],
        [None, 2, 3.5, None, 46096],
        ["349", 2, True],
        [None, None],
        [None, None, None, "x"],
    )
    schema = DataType.fromDDL("fee decimal(12,2), id bigint, day date, absent string")
    result = read_sheets(create_files_df(spark, a=content), schema=schema).drop(
        "folder", "file_name"
    )
    null_rows = [(row_no, None, None, None, None) for row_no in (3, 4, 6)]
    assert to_multiset(result) == to_multiset(
        [(2, Decimal("1.01"), 3, date(2026, 3, 15), None), *null_rows]
    )


def test_list_workbooks_returns_relative_folders(spark, tmp_path):
    root = tmp_path / "in box"
    for name in ("a.xlsx", "wave=1/ž +/B.XLS", "wave=1/c.txt"):
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(b"123")
    files = list_tree(spark, str(root))

    result = list_workbooks(files, expect=2).drop("modified_at")
    assert to_multiset(result) == to_multiset(
        [(".", "a.xlsx", 3), ("wave=1/ž +", "B.XLS", 3)]
    )
    with pytest.raises(ValueError, match="expected 3 workbooks but found 2"):
        list_workbooks(files, expect=3)


def test_read_sheets_reads_all_cells_in_sample_archive(
    spark, archive_dir, sample_sheets
):
    expected = [
        (*file, row_no, header, format_report_value(value))
        for file, (headers, *rows) in sample_sheets.items()
        for row_no, row in enumerate(rows, 2)
        for header, value in zip(headers, row)
        if value is not None
    ]
    assert to_multiset(
        source_queries.read_sheets(spark, archive_dir).drop("kind")
    ) == to_multiset(expected)


def test_sheet_exceeding_buffer_limit_is_read_completely(spark, monkeypatch):
    monkeypatch.setattr("wavetally.sources.workbooks.MAX_HELD_BYTES", 0)
    files = create_files_df(spark, a=build_workbook(["A"], ["x"], ["y"]), b=b"-")
    assert sorted(read_sheets(files).select("value").collect()) == [("x",), ("y",)]


def test_export_writes_one_report_per_wave(spark, tmp_path):
    fee = Decimal("1.50")
    services = create_services_df(
        spark,
        *(
            service(payer, 1, "03-15", fee=fee, note="😀\n")
            for payer in (1, 1, 1, 2, None)
        ),
        service(2, 2, "03-15"),
        service(3, 3, "03-14"),
        service(4, None, "03-15"),
    )
    journal = create_journal_df(spark, entry(2, 1, "03-15"), entry(None, 2, "03-15"))
    export_dir = handover.export_wave_workbooks(
        services,
        journal,
        date(2026, 3, 15),
        str(tmp_path),
        at("03-15 08:00"),
        rows_per_sheet=2,
    )

    assert to_multiset(handover.wave_workbook_totals(spark, export_dir)) == to_multiset(
        [
            (1, "Detail", 3, 1, 3 * fee, 6, f"{export_dir}/1"),
            (1, "Souhrn", 5, 2, 5 * fee, 10, f"{export_dir}/1"),
            (2, "Detail", 0, 0, 0, 0, f"{export_dir}/2"),
            (2, "Souhrn", 1, 1, 0, 0, f"{export_dir}/2"),
        ]
    )
    last_part = read_workbook(
        Path(export_dir, "1", "part3_wave_report_20260315_080000.xlsx").read_bytes()
    )
    assert list(last_part) == ["Detail", "Souhrn", "SQL_dotazy"]
    assert last_part["Detail"] == [services.columns]
    assert [row[0] for row in last_part["SQL_dotazy"]] == ["Dotaz", "Detail", "Souhrn"]


def test_exported_workbook_totals_match_source_tables(spark, duck, data_dir):
    expected = duck.sql("""
        SELECT
            wave_id,
            sheet,
            count(*) FILTER (kept),
            count(DISTINCT platce_id) FILTER (kept),
            coalesce(sum(fee) FILTER (kept), 0),
            coalesce(sum(length(note)) FILTER (kept), 0)
        FROM (
            SELECT *, sheet = 'Souhrn' OR platce_id NOT IN (
                SELECT id_platce FROM payer_journal j
                WHERE j.wave_id = s.wave_id AND stav = 'storno' AND j.report_date >= '2026-03-15'
            ) AS kept
            FROM (SELECT *, unnest(['Detail', 'Souhrn']) AS sheet FROM service_snapshots) s
            WHERE wave_id IS NOT NULL AND report_date >= '2026-03-15'
        )
        GROUP BY wave_id, sheet
    """)
    assert to_multiset(
        wave_workbooks_export(spark, data_dir).drop("location")
    ) == to_multiset(expected.fetchall())
