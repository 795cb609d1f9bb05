"""Audit web archive replicas by comparing their Merkle trees.

Records are the leaves. The levels above are increasingly wide offset ranges, files, file buckets
and the root. Each site hashes its own replica and stores the tree. An audit reads only the trees:
one row from each if the roots match, and otherwise the children of the nodes that differ.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat_ws,
    lit,
    lpad,
    pmod,
    sha2,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wavetally.llm.documents import broadcast_if_small
from wavetally.operators.joins import join_lookup
from wavetally.workspace import materialize

FILE_BUCKETS = 1024
RANGE_BYTES = (1 << 24, 1 << 18)

# A node is identified by its path: file bucket, file, the start of each range, and offset.
LEAF_DEPTH = 3 + len(RANGE_BYTES)

_NODE_SCHEMA = (
    "node array<string>, digest string, record struct<file: string, offset: bigint, "
    "length: bigint, digest: string, readable: boolean, target_uri: string>"
)


@dataclass(frozen=True)
class MerkleTree:
    """A Merkle tree stored as one Parquet directory per depth."""

    spark: SparkSession
    path: str

    @classmethod
    def build(cls, records: DataFrame, path: str) -> "MerkleTree":
        """Build a tree from the output of `hash_records` and write it to a new directory."""
        tree = cls(records.sparkSession, path)
        offset = col("offset")
        starts = [*(offset - offset % size for size in RANGE_BYTES), offset]
        bucket = pmod(xxhash64("file"), lit(FILE_BUCKETS)).cast("string")
        node = array(
            bucket, "file", *(lpad(start.cast("string"), 19, "0") for start in starts)
        )
        record = struct("file", "offset", "length", "digest", "readable", "target_uri")
        nodes = records.select(node.alias("node"), "digest", record.alias("record"))
        for depth in range(LEAF_DEPTH, 0, -1):
            nodes.write.parquet(tree._folder(depth))
            nodes = _build_parent_nodes(tree.nodes(depth), depth)
        nodes.write.parquet(tree._folder(0))
        return tree

    def nodes(self, depth: int) -> DataFrame:
        """Read each `node` at the given depth with its `digest` and, for leaves, its `record`."""
        return self.spark.read.schema(_NODE_SCHEMA).parquet(self._folder(depth))

    def root(self) -> str | None:
        """Return the root digest, or None if the archive has no files."""
        root_row = self.nodes(0).first()
        return root_row and root_row["digest"]

    def _folder(self, depth: int) -> str:
        return f"{self.path}/depth-{depth}"


def find_differing_nodes(original: MerkleTree, replica: MerkleTree) -> list[DataFrame]:
    """Return, per depth, each differing `node` with its `expected` and `found` records.

    Only the children of differing nodes are compared. The list is empty if the roots match.
    """
    if original.root() == replica.root():
        return []
    diffs = []
    for depth in range(1, LEAF_DEPTH + 1):
        sides = [tree.nodes(depth) for tree in (original, replica)]
        if diffs:
            parents = broadcast_if_small(diffs[-1].select(col("node").alias("suspect")))
            parent_differs = _get_parent_path(depth) == col("suspect")
            sides = [side.join(parents, parent_differs, "semi") for side in sides]
        expected, found = (
            side.toDF("node", f"{name}_digest", name)
            for side, name in zip(sides, ("expected", "found"))
        )
        joined = expected.join(found, "node", "full")
        differing = joined.filter("expected_digest IS DISTINCT FROM found_digest")
        diffs.append(
            materialize(differing.select("node", "expected", "found"), "differing")
        )
    return diffs


def audit_replica(original: MerkleTree, replica: MerkleTree) -> DataFrame:
    """Report how a replica differs from the original; no rows if they match or both are empty.

    Returns `file`, `finding`, the original's `offset`, `length` and `target_uri`, and
    `replica_offset`, `replica_length` and `replica_readable`. A record is "moved" if its bytes are
    elsewhere in the file, "altered" if different bytes start at its offset, and otherwise
    "missing". Bytes present only in the replica are "unexpected".
    """
    diffs = find_differing_nodes(original, replica)
    empty_diff = (
        original.nodes(0).selectExpr("record AS expected", "record AS found").limit(0)
    )
    leaves = diffs[-1] if diffs else empty_diff
    expected, found = (
        leaves.select(f"{side}.file", f"{side}.offset", f"{side}.digest", side).dropna()
        for side in ("expected", "found")
    )
    join_keys = ["file", "digest"]
    first_found = found.groupBy(*join_keys).agg(F.min("found").alias("found"))
    moved = join_lookup(expected, first_found, join_keys).withColumn(
        "finding", lit("moved")
    )
    removed = expected.join(found, join_keys, "anti")
    added = found.join(expected, join_keys, "anti")
    finding = (
        when(col("found").isNull(), "missing")
        .when(col("expected").isNull(), "unexpected")
        .otherwise("altered")
    )
    unmatched = removed.join(added.drop("digest"), ["file", "offset"], "full")
    return moved.unionByName(unmatched.withColumn("finding", finding)).select(
        "file",
        "finding",
        "expected.offset",
        "expected.length",
        "expected.target_uri",
        col("found.offset").alias("replica_offset"),
        col("found.length").alias("replica_length"),
        col("found.readable").alias("replica_readable"),
    )


def _get_parent_path(depth: int) -> Column:
    return F.slice("node", 1, depth - 1)


def _build_parent_nodes(children: DataFrame, depth: int) -> DataFrame:
    """Hash each node's sorted children with their last path segment, so moves change the digest."""
    entries = sort_array(collect_list(concat_ws(" ", col("node")[depth - 1], "digest")))
    digest = sha2(array_join(entries, "\n"), 256).alias("digest")
    return children.groupBy(_get_parent_path(depth).alias("node")).agg(digest)
