"""Tests that directory scans include every file on disk, regardless of name or size."""

from pathlib import Path

import pytest

from tests.support import at, to_multiset, table, values
from tests.workbook_support import build_workbook
from wavetally.plans.workbooks.folders import FolderComparison
from wavetally.plans.workbooks.manifest import ArchiveManifest
from wavetally.sources.text_files import read_lines
from wavetally.sources.trees import WatchedTree, list_tree
from wavetally.streaming.workbook_inbox import WorkbookInbox

ONE, TWO = (build_workbook(["PLATCE_ID"], [payer]) for payer in (1, 2))
FILES = {
    ("with_empty", "a.xlsx"): ONE,
    ("with_empty", "b.xlsx"): TWO,
    ("with_empty", "c.xlsx"): b"",
    ("underscore", "_a.xlsx"): ONE,
    ("underscore", "b.xlsx"): TWO,
    ("_2026/.old", ".a.xlsx"): ONE,
    ("_2026/.old", "b.xlsx"): b"",
}


@pytest.fixture
def root(tmp_path) -> Path:
    for (folder, name), content in FILES.items():
        (tmp_path / "in" / folder).mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / folder / name).write_bytes(content)
    return tmp_path / "in"


def test_list_tree_applies_skip_pattern_and_rejects_missing_root(spark, root):
    assert list_tree(spark, str(root), skip="^[_.]").count() == 4
    with pytest.raises(FileNotFoundError):
        list_tree(spark, str(root / "unknown"))


def test_inbox_includes_hidden_and_empty_files(spark, root, tmp_path):
    job = WorkbookInbox(spark, str(tmp_path / "job"))
    result = job.catch_up(WatchedTree(spark, str(root), str(tmp_path / "log")).stream())
    assert values(result, "previous_file") == ["_a.xlsx", "a.xlsx", None, None, None]
    assert job.unreadable().count() == 2


def test_read_lines_reads_all_files(spark, tmp_path):
    names = ["a.txt", "_a.txt", "_2026/b.txt"]
    (tmp_path / "_2026").mkdir()
    (tmp_path / "empty.txt").touch()
    for name in names:
        (tmp_path / name).write_bytes("﻿ž\r\n\rx\n".encode())
    lines = list(enumerate(["ž", "", "x"], 1))
    assert to_multiset(read_lines(spark, str(tmp_path))) == to_multiset(
        (n, *line) for n in names for line in lines
    )
    assert to_multiset(
        read_lines(spark, str(tmp_path / "_a.txt")).drop("file_name")
    ) == to_multiset(lines)
    assert set(
        values(read_lines(spark, str(tmp_path), skip="^(a|_2)"), "file_name")
    ) == {"_a.txt"}


def test_manifest_rescan_detects_added_modified_and_deleted_files(
    spark, root, tmp_path
):
    def scan() -> list:
        changes = ArchiveManifest(spark, str(tmp_path / "manifest")).scan(
            list_tree(spark, str(root))
        )
        return sorted(changes.select("change", "file_name").collect())

    assert scan() == sorted(("added", name) for _, name in FILES)
    manifest_df = ArchiveManifest(spark, str(tmp_path / "manifest")).files.read()
    assert to_multiset(manifest_df.select("size_bytes", "copies")) == to_multiset(
        (len(content), list(FILES.values()).count(content))
        for content in FILES.values()
    )
    (root / "with_empty/c.xlsx").write_bytes(b"\0")
    (root / "underscore/_a.xlsx").rename(root / "underscore/_b.xlsx")
    (root / "underscore/b.xlsx").touch()
    assert scan() == [("added", "_b.xlsx"), ("altered", "c.xlsx"), ("lost", "_a.xlsx")]
    assert scan() == []
