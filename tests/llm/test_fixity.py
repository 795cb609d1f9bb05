"""Fixity tests using synthetic WARC archives and simulated corruption."""

import gzip
import hashlib
import random
import shutil
from datetime import datetime
from pathlib import Path

import pytest

from tests.llm.corpus import add_conflicting_columns
from tests.support import to_multiset, table
from wavetally.llm.fixity import (
    LEAF_DEPTH,
    MerkleTree,
    audit_replica,
    find_differing_nodes,
)
from wavetally.llm.warc import hash_records, write_warc

PAGE_SCHEMA = "page_id bigint, url string, html string"
CRAWLED_AT = datetime(2026, 1, 1)
FIRST_FILE = "pages-00000-000.warc.gz"


def build_merkle_tree(spark, warc_dir: Path) -> MerkleTree:
    return MerkleTree.build(hash_records(spark, str(warc_dir)), f"{warc_dir}-tree")


@pytest.fixture(scope="module")
def original(spark, tmp_path_factory) -> tuple[Path, MerkleTree, list]:
    """A multi-file archive's directory, its Merkle tree, and the records of its first file."""
    rng = random.Random(1)
    warc_dir = tmp_path_factory.mktemp("archive") / "original"
    pages = [
        (page_id, f"http://a.org/{page_id}", rng.randbytes(8_000).hex())
        for page_id in range(200)
    ]
    write_warc(
        table(spark, PAGE_SCHEMA, pages).coalesce(1),
        str(warc_dir),
        CRAWLED_AT,
        file_bytes=800_000,
    )
    tree = build_merkle_tree(spark, warc_dir)
    records = sorted(row.record for row in tree.nodes(LEAF_DEPTH).collect())
    return warc_dir, tree, [record for record in records if record.file == FIRST_FILE]


@pytest.fixture
def replica(original, tmp_path) -> Path:
    return shutil.copytree(original[0], tmp_path / "replica")


def test_edge_case_pages_round_trip_and_every_byte_is_hashed(spark, tmp_path):
    duplicate_row = (1, "http://a.org/ž b\r\n", "WARC/1.1\r\n\r\n😀")
    rows = [
        duplicate_row,
        duplicate_row,
        (None, None, None),
        (2, "", ""),
        (3, "u", "long " * 400_000),
    ]
    pages_df = add_conflicting_columns(table(spark, PAGE_SCHEMA, rows))
    files_df = write_warc(pages_df, str(tmp_path), CRAWLED_AT)
    records = hash_records(spark, str(tmp_path)).collect()
    payloads = []
    for record in records:
        raw_record = (tmp_path / record.file).read_bytes()[record.offset :][
            : record.length
        ]
        assert (record.digest, record.readable) == (
            hashlib.sha256(raw_record).hexdigest(),
            True,
        )
        payloads.append(
            gzip.decompress(raw_record).partition(b"\r\n\r\n")[2][:-4].decode()
        )

    assert sorted(payloads) == sorted(html or "" for *_, html in rows)
    assert sum(row.records for row in files_df.collect()) == len(rows)
    assert sum(row.length for row in records) == sum(
        f.stat().st_size for f in tmp_path.iterdir()
    )
    assert "http://a.org/%C5%BE%20b%0D%0A" in {record.target_uri for record in records}


def test_splits_uncompressed_archives_and_resumes_after_corrupt_records(
    spark, tmp_path
):
    record = (
        b"WARC/1.0\r\nwarc-target-uri: u\r\nContent-Length: 9\r\n\r\nWARC/1.0\n\r\n\r\n"
    )
    corrupt_record = record.replace(b": 9", b": 7")
    (tmp_path / "_a.warc").write_bytes(
        record + corrupt_record + b"\r\n" + record + record[:-1]
    )
    (tmp_path / "empty.warc").touch()
    size = len(record)
    records_df = hash_records(spark, str(tmp_path)).select(
        "file", "offset", "length", "target_uri"
    )
    assert sorted(records_df.collect()) == [
        ("_a.warc", 0, size, "u"),
        ("_a.warc", size, size + 2, None),
        ("_a.warc", 2 * size + 2, size, "u"),
        ("_a.warc", 3 * size + 2, size - 1, None),
        ("empty.warc", 0, 0, None),
    ]


@pytest.mark.parametrize("piece_bytes", [3_000, 100_000])
def test_chunked_hashing_matches_whole_file_hashing(spark, replica, piece_bytes):
    content = bytearray((replica / FIRST_FILE).read_bytes())
    content[:4] = content[-4:] = bytes(4)
    content[90_000:230_000] = bytes(140_000)
    (replica / FIRST_FILE).write_bytes(content)
    expected_df = hash_records(spark, str(replica))
    assert expected_df.filter("NOT readable").count() == 3
    assert to_multiset(hash_records(spark, str(replica), piece_bytes)) == to_multiset(
        expected_df
    )


def test_identical_replica_is_verified_by_root_hash_alone(spark, original, replica):
    replica_tree = build_merkle_tree(spark, replica)
    assert replica_tree.root() == original[1].root() is not None
    assert find_differing_nodes(original[1], replica_tree) == []
    assert audit_replica(original[1], replica_tree).isEmpty()


def test_bit_flip_is_located_along_a_single_branch(spark, original, replica):
    _, tree, records = original
    target_record = records[40]
    content = bytearray((replica / FIRST_FILE).read_bytes())
    content[target_record.offset + 500] ^= 1
    (replica / FIRST_FILE).write_bytes(content)
    replica_tree = build_merkle_tree(spark, replica)

    assert [
        level_df.count() for level_df in find_differing_nodes(tree, replica_tree)
    ] == [1] * LEAF_DEPTH
    assert tree.nodes(LEAF_DEPTH - 1).count() > 6
    byte_range = target_record.offset, target_record.length
    assert audit_replica(tree, replica_tree).collect() == [
        (FIRST_FILE, "altered", *byte_range, "http://a.org/40", *byte_range, False)
    ]


def test_audit_distinguishes_moved_missing_and_unexpected_records(
    spark, original, replica
):
    _, tree, records = original
    content = (replica / FIRST_FILE).read_bytes()
    raw_records = [content[record.offset :][: record.length] for record in records]
    (replica / FIRST_FILE).write_bytes(
        b"".join([raw_records[1], raw_records[0], *raw_records[2:-1]])
    )
    (replica / "new.warc.gz").write_bytes(raw_records[-1])

    findings_df = audit_replica(tree, build_merkle_tree(spark, replica)).select(
        "file", "finding", "offset", "replica_offset"
    )
    assert to_multiset(findings_df) == to_multiset(
        [
            (FIRST_FILE, "moved", 0, len(raw_records[1])),
            (FIRST_FILE, "moved", len(raw_records[0]), 0),
            (FIRST_FILE, "missing", records[-1].offset, None),
            ("new.warc.gz", "unexpected", None, 0),
        ]
    )


def test_empty_archive_has_no_root_and_reports_all_records_missing(
    spark, original, tmp_path
):
    assert write_warc(
        table(spark, PAGE_SCHEMA, []), str(tmp_path / "empty"), CRAWLED_AT
    ).isEmpty()
    empty_tree = build_merkle_tree(spark, tmp_path / "empty")
    assert empty_tree.root() is None and audit_replica(empty_tree, empty_tree).isEmpty()
    assert audit_replica(original[1], empty_tree).groupBy(
        "finding"
    ).count().collect() == [("missing", 200)]
