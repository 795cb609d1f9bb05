from collections import Counter
from itertools import groupby
from pathlib import Path

from tests.support import at, to_multiset
from tests.workbook_support import is_ignored_column, format_report_value
from wavetally.plans.workbooks.folders import compare_folder_tree
from wavetally.plans.workbooks.queries import compare_workbook_folders


def compute_expected_findings(sheets: list) -> list[tuple]:
    if len(sheets) != 2:
        return [("file_count",)]
    if not all(sheet and "PLATCE_ID" in sheet[0] for sheet in sheets):
        return [("unreadable",)]
    old_rows, new_rows = (
        [dict(zip(headers, row)) for row in rows] for headers, *rows in sheets
    )
    old_payers, new_payers = (
        Counter(row["PLATCE_ID"] for row in rows) for rows in (old_rows, new_rows)
    )
    if any(
        old_payers[payer] * new_payers[payer] > 1
        for payer in old_payers.keys() - {None}
    ):
        return [("ambiguous",)]
    return [
        *(
            ("missing", payer)
            for payer in old_payers.elements()
            if payer not in new_payers
        ),
        *(("new", payer) for payer in new_payers.elements() if payer not in old_payers),
        *(
            (
                "changed",
                old_row["PLATCE_ID"],
                header,
                format_report_value(value),
                format_report_value(new_row.get(header)),
            )
            for old_row in old_rows
            for new_row in new_rows
            if old_row["PLATCE_ID"] is not None
            and old_row["PLATCE_ID"] == new_row["PLATCE_ID"]
            for header, value in old_row.items()
            if not is_ignored_column(header) and value != new_row.get(header)
        ),
    ]


def test_sample_archive_comparison_matches_reference_implementation(
    spark, archive_dir, sample_workbooks, sample_sheets
):
    expected = [
        (folder, *finding, *[None] * (5 - len(finding)))
        for folder, files in groupby(sample_workbooks, lambda file: file[0])
        for finding in compute_expected_findings(
            [sample_sheets.get(file) for file in files]
        )
    ]
    assert len({finding[1] for finding in expected}) == 6
    assert to_multiset(compare_workbook_folders(spark, archive_dir)) == to_multiset(
        expected
    )
