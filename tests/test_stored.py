import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, count, count_if, expr, lit

from tests.support import to_multiset, table
from wavetally.sources.files import SharedPath
from wavetally.sources.keyed import KeyedTable
from wavetally.sources.stored import StoredTable
from wavetally.workspace import materialize, scratch_scope, get_checkpoint_dir


def rows(spark, *pairs):
    return table(spark, "key string, value bigint", pairs)


def create_keyed_table(spark, folder) -> StoredTable:
    return StoredTable(spark, str(folder), col("key"))


def test_partitions_are_overwritten_cleared_and_read_independently(spark, tmp_path):
    create_keyed_table(spark, tmp_path).replace(
        rows(spark, ("a", 1), ("b/*", 2), ("c", 3), (None, 4))
    )
    create_keyed_table(spark, tmp_path).replace(rows(spark, ("a", 5)), parts=["c"])

    stored = create_keyed_table(spark, tmp_path)
    assert to_multiset(stored.read()) == to_multiset([("a", 5), ("b/*", 2), (None, 4)])
    assert len(stored.read(["b/*", "unknown"]).inputFiles()) == 1


def test_repeated_appends_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("wavetally.sources.stored.MAX_FOLDERS_PER_PART", 3)
    stored = create_keyed_table(spark, tmp_path)
    appended = [("a", 1), ("a", 1), ("a", 2), ("b", 3)]
    for row in appended:
        stored.append(rows(spark, row))
    assert to_multiset(stored.read()) == to_multiset(appended)
    assert (len(stored.read().inputFiles()), stored.last_written) == (2, ["b"])


def test_empty_table_preserves_schema(spark, tmp_path):
    stored = create_keyed_table(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        stored.read()
    stored.replace(rows(spark))
    assert (stored.read().columns, stored.read().count()) == (["key", "value"], 0)


def test_failed_update_leaves_rows_and_progress_unchanged(spark, tmp_path):
    create_keyed_table(spark, tmp_path).append(rows(spark, ("a", 1)), batch=1)
    failing_df = spark.range(2).select(
        lit("a").alias("key"), expr("1 div id").alias("value")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        create_keyed_table(spark, tmp_path).replace(failing_df, batch=2)

    stored = create_keyed_table(spark, tmp_path)
    assert (to_multiset(stored.read()), stored.progress) == (
        to_multiset([("a", 1)]),
        {"batch": 1},
    )


def test_stale_writer_is_rejected(spark, tmp_path):
    writer = create_keyed_table(spark, tmp_path)
    stale_writer = create_keyed_table(spark, tmp_path)
    writer.append(rows(spark, ("a", 1)))
    with pytest.raises(FileExistsError):
        stale_writer.append(rows(spark, ("a", 2)))


def keyed(spark, folder, **options) -> KeyedTable:
    return KeyedTable(spark, str(folder), ["key"], **options)


def test_small_upsert_writes_small_delta_and_deletes_no_files(spark, tmp_path):
    def get_size_bytes() -> int:
        return sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))

    original_df = spark.range(200_000).selectExpr("id AS key", "xxhash64(id) AS value")
    keyed(spark, tmp_path).upsert(original_df)
    before_df = keyed(spark, tmp_path).read()
    bytes_before = get_size_bytes()
    keyed(spark, tmp_path).upsert(
        spark.range(0, 200_000, 1_000).selectExpr("id AS key", "0L AS value")
    )

    stored = keyed(spark, tmp_path)
    assert stored.read().agg(count("*"), count_if(col("value") == 0)).first() == (
        200_000,
        200,
    )
    assert get_size_bytes() < 1.01 * bytes_before and not stored.superseded_folders()
    assert before_df.exceptAll(original_df).isEmpty()


@pytest.mark.parametrize("fold_at_share", [0, 2.5, 1_000])
def test_read_returns_latest_rows_per_key_for_any_compaction_threshold(
    spark, tmp_path, monkeypatch, fold_at_share
):
    monkeypatch.setattr("wavetally.sources.keyed.FOLD_AT_SHARE", fold_at_share)
    rng, expected = random.Random(4), []
    for version in range(6):
        upserts = [(key, version) for key in rng.choices([None, *"abcd"], k=3)]
        deletes = [(key, None) for key in rng.choices([None, *"abcd"], k=1)]
        keyed(spark, tmp_path).upsert(
            rows(spark, *upserts), removed=rows(spark, *deletes)
        )
        expected = [
            row for row in expected if row[0] not in dict(upserts + deletes)
        ] + upserts
        assert to_multiset(keyed(spark, tmp_path).read()) == to_multiset(expected)
    assert bool(keyed(spark, tmp_path).superseded_folders()) == (fold_at_share < 1_000)


def test_read_unsettled_includes_superseded_rows_but_not_tombstones(spark, tmp_path):
    stored = keyed(spark, tmp_path)
    stored.upsert(rows(spark, ("a", 1), ("b", 1)))
    assert not stored.has_changes
    stored.upsert(rows(spark, ("a", 2)), removed=rows(spark, ("b", None)))
    assert stored.has_changes
    assert to_multiset(stored.read_unsettled()) == to_multiset(
        [("a", 1), ("b", 1), ("a", 2)]
    )


def test_scratch_tables_persist_in_checkpoint_dir_until_scope_exits(spark):
    outer_df = materialize(spark.range(3), "kept")
    with scratch_scope():
        file = Path(
            materialize(spark.range(3), "brief").inputFiles()[0].removeprefix("file:")
        )
        assert file.exists()
    assert file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not file.exists()
    assert outer_df.count() == 3


def test_discard_ignores_non_scratch_folders(spark, tmp_path):
    SharedPath(spark, str(tmp_path)).discard()
    assert tmp_path.exists()


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
