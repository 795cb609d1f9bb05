"""Tests for reading and writing CSV files, text files and reports."""

import random
from pathlib import Path

import pytest

from tests.support import at, to_multiset, force_small_partitions, settings, table
from wavetally.plans.reports import handover
from wavetally.plans.reports.queries import wave_catalog_export
from wavetally.sources import queries
from wavetally.sources.text_files import read_lines


def test_wave_catalog_export_overwrites_single_sorted_file(spark, tmp_path):
    schema = "id bigint, description string"
    with force_small_partitions(spark):
        waves_df = table(
            spark, schema, [(wave_id, "č") for wave_id in range(90, 0, -1)]
        )
        output_path = Path(
            handover.export_wave_catalog(waves_df, str(tmp_path / "new"))
        )
    assert output_path.read_text("utf-8").splitlines() == [
        f"({n}, 'č')" for n in range(1, 91)
    ]

    handover.export_wave_catalog(
        table(spark, schema, [(2, None)]), str(tmp_path / "new")
    )
    assert output_path.read_text("utf-8") == "(2, None)\n"


def test_wave_catalog_round_trips_as_python_tuples(spark, duck, data_dir):
    waves = duck.sql(
        "SELECT id, description FROM migration_waves ORDER BY id"
    ).fetchall()
    expected = [(line_no, wave[0], repr(wave)) for line_no, wave in enumerate(waves, 1)]
    assert to_multiset(wave_catalog_export(spark, data_dir)) == to_multiset(expected)


def test_write_lines_writes_every_row(spark, duck, data_dir):
    entries = duck.sql(
        "SELECT report_id, id_platce, stav FROM payer_journal"
    ).fetchall()
    assert to_multiset(queries.write_lines(spark, data_dir)) == to_multiset(
        zip(map(repr, entries))
    )


def test_read_lines_preserves_line_numbers_across_input_splits(spark, tmp_path):
    files = {
        "a b+%.csv": [f"ž{9 - n % 10}" for n in range(200)],
        "sub/a.csv": ["x", "", "x"],
    }
    (tmp_path / "sub").mkdir()
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines), "utf-8")
    with settings(
        spark, {"spark.sql.files.maxPartitionBytes": "200"}
    ), force_small_partitions(spark):
        lines_df = read_lines(spark, str(tmp_path))
    assert to_multiset(lines_df) == to_multiset(
        (name, *line) for name in files for line in enumerate(files[name], 1)
    )
