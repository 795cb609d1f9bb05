"""Synthetic edge-case rows: nulls, ties, duplicates and boundary values.

Each column is sampled from a small set of values, so collisions that are rare in real data are common.
"""

import random
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import at

TIMES = [
    None,
    *map(
        at,
        [
            "02-15 23:59:59",
            "03-06",
            "03-06 12:00",
            "03-08 02:30",
            "03-13",
            "03-13 08:00",
        ],
    ),
    *map(at, ["03-14 23:59:59.999999", "03-15", "03-15 08:00"]),
]
WAVES = [None, 7, 202602160001, 202603020001, 202603020002]
PAYERS = [None, -1, 0, 1, 2, 3, 4, 5, 99, 100]
SERVICE_IDS = [None, *range(14)]
REFERENCES = [None, "", " ", "a1", "A1", " A1", "B2"]
FEES = [None, *map(Decimal, ["0.00", "-5.00", "100.00", "100.01", "9999999999.99"])]
NOTES = [
    None,
    "x",
    " x ",
    "X",
    "null",
    "NA",
    'a"b,c\\',
    "one\r\ntwo\n",
    "=1+1",
    "😀     é",
]
NAMES = [
    None,
    "",
    "Žofie",
    "žofie ",
    "Zofie",
    "Žofi",
    "Z\N{COMBINING CARON}ofie",
    "😀ofie",
]

_COMMON_VALUES = {
    "report_date": TIMES,
    "loaded_at": TIMES[1:],
    "wave_id": WAVES,
    "cu_ref_no": REFERENCES,
    "ca_ref_no": REFERENCES,
}
_SERVICE_VALUES = {
    **_COMMON_VALUES,
    "platce_id": PAYERS,
    "service_id": SERVICE_IDS,
    "replaces_id": [*[None] * 150, *SERVICE_IDS, 404],
    "service_type": [None, "TV", "INET"],
    "service_state": [None, "ACTIVE", "active", "DEACTIVATED"],
    "status_reason": [None, "END_CUSTOMER"],
    "tariff": [None, "a", "Ž"],
    "fee": FEES,
    "note": NOTES,
    "zavaznost": [None, 0, 1, 3],
}
_JOURNAL_VALUES = {
    **_COMMON_VALUES,
    "id_platce": PAYERS,
    "cu_ref_no": REFERENCES[::3],
    "ca_ref_no": REFERENCES[:2],
    "stav": [None, "storno", " Storno", "hotovo", "chyba", "nový"],
}
_EXPORT_VALUES = {
    **_SERVICE_VALUES,
    "platce_id": [None, *range(120)],
    "payer_name": NAMES,
    "paperless": [None, True, False],
    "active_from": [None, date(2020, 2, 29)],
}
_OLD_EXPORT_VALUES = {
    **_EXPORT_VALUES,
    "speed_mbps": [None, 100],
    "discount_code": [None, 7],
}
_NEW_EXPORT_VALUES = {
    **_EXPORT_VALUES,
    "speed_mbps": [None, float("nan"), 100.0, 100.01, 100.02, 25_000_000.0],
    "discount_code": [None, "7", "007"],
}
_LINE_FIELD_VALUES = [
    ["", "1", "2", "002", "-1", " 1", "1" * 19],
    ["", "a1"],
    [""],
    ["", "7", "7", "x", "7;7"],
    [
        "",
        "06-03-2026",
        "08-03-2026 02:30:00",
        "01-01-2026",
        "30-02-2026",
        "06-03-2026 24:00:00",
    ],
    ["", "storno", "storno", "storno "],
]
_REQUEST_VALUES = {
    "requested_at": TIMES[1:],
    "wave_list": [
        None,
        " , ",
        "7",
        "007,7",
        "\t202602160001,\n202603020002",
        "7,x",
        "١٢",
    ],
    "as_of_text": [
        None,
        None,
        "15-03-2026",
        "16-03-2026",
        "15-03-2026\n",
        "29-02-2026",
    ],
    "query_text": [None, " \n", "\tselect\r\n        1  \n"],
}


def write_tables_with_edge_cases(
    source_dir: Path, target_dir: Path, seed: int = 0
) -> None:
    """Copy the source tables to the target directory with edge-case rows appended."""
    rng = random.Random(seed)

    def generate_rows(
        column_values: dict[str, list], num_rows: int, id_column: str
    ) -> list[dict]:
        return [
            {column: rng.choice(options) for column, options in column_values.items()}
            | {id_column: row_id}
            for row_id in rng.sample(range(num_rows), num_rows)
        ]

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.choices(rows, k=len(rows) // 10)

    entries = generate_rows(_JOURNAL_VALUES, 300, "report_id")
    for row in entries:
        # A cancellation with a null payer empties its wave's report, so restrict these to one wave.
        if row["id_platce"] is None and row["stav"] == "storno":
            row["wave_id"] = 7
    lines = [";".join(map(rng.choice, _LINE_FIELD_VALUES)) for _ in range(400)]
    services = generate_rows(_SERVICE_VALUES, 400, "report_id")
    # Include an unfinished migration: a payer marked done with pending and suspended services.
    last_day_overrides = {"platce_id": 50, "id_platce": 50, "report_date": at("03-15")}
    entries[0] |= last_day_overrides | {"stav": "hotovo"}
    for i, state in enumerate(["PENDING", " suspended", "ACTIVE"]):
        services[i] |= last_day_overrides | {
            "service_id": 50 + i,
            "service_state": state,
        }
    extra_rows_by_table = {
        "service_snapshots": add_duplicates(services),
        "payer_journal": add_duplicates(entries),
        "detail_old": add_duplicates(
            generate_rows(_OLD_EXPORT_VALUES, 110, "report_id")
        ),
        "detail_new": add_duplicates(
            generate_rows(_NEW_EXPORT_VALUES, 110, "report_id")
        ),
        "journal_lines": [
            {"file_name": "aŽ"[i % 2], "line_no": i // 2 + 1, "line_text": line}
            for i, line in enumerate(lines)
        ],
        "report_requests": generate_rows(_REQUEST_VALUES, 40, "request_id"),
        "migration_waves": [{"id": 7, "description": "it's\x07 \N{NO-BREAK SPACE}🫠"}],
        "reviewed_pairs": [],
        "workbook_files": [],
    }
    for table_name, extra_rows in extra_rows_by_table.items():
        source_table = pq.read_table(source_dir / f"{table_name}.parquet")
        combined_table = pa.concat_tables(
            [source_table, pa.Table.from_pylist(extra_rows, source_table.schema)]
        )
        pq.write_table(combined_table, target_dir / f"{table_name}.parquet")
