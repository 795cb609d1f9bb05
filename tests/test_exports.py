"""Tests for comparing and synchronising two saved exports."""

import pytest

from tests.support import to_multiset, table
from wavetally.plans.exports.comparison import AmbiguousKeysError, compare_exports
from wavetally.plans.exports.sync import ExportReplica

SCHEMA = "id bigint, tariff string, seen int"
OLD_ROWS = [(1, "a", 1), (2, "a", 1), (3, "a", 1), (5, "a", 1), (None, "a", 1)]
NEW_ROWS = [(1, "a", 2), (2, None, 2), (4, "b", 2), (5, "a", 2), (5, "b", 2)]


@pytest.fixture
def paths(spark, tmp_path) -> list[str]:
    export_paths = [str(tmp_path / name) for name in ("monday.v1", "friday.parquet")]
    for path, rows in zip(export_paths, (OLD_ROWS, NEW_ROWS)):
        table(spark, SCHEMA, rows).write.parquet(path)
    return export_paths


def test_strict_mode_rejects_ambiguous_keys_before_writing(spark, paths, tmp_path):
    with pytest.raises(AmbiguousKeysError, match=r"\(5,\)"):
        compare_exports(spark, *paths, str(tmp_path / "out"), ["id"], strict=True)
    assert not (tmp_path / "out").exists()


def test_synchronise_is_idempotent(spark, tmp_path):
    old_df = table(spark, SCHEMA, OLD_ROWS)
    new_df = table(spark, SCHEMA, NEW_ROWS)
    replica = ExportReplica(spark, str(tmp_path), ["id"], ["tariff"])
    assert to_multiset(replica.synchronise(old_df, new_df)) == to_multiset(
        [(1, "keep", "a"), (2, "update", None), (3, "delete", None), (4, "insert", "b")]
    )
    initial_files = set(replica.table.read().inputFiles())

    assert to_multiset(
        replica.synchronise(old_df, new_df).drop("tariff")
    ) == to_multiset((key, "keep") for key in (1, 2, 4))
    assert set(replica.table.read().inputFiles()) == initial_files
    assert to_multiset(replica.quarantine.read().select("id", "Zdroj")) == to_multiset(
        [(None, "old"), (5, "old"), (5, "new"), (5, "new")]
    )
