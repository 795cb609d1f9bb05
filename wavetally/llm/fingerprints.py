"""Compact MinHash fingerprints for estimating the Jaccard similarity of two texts' shingles.

Each shingle is hashed once, and each bin keeps its minimum hash (Li, Owen and Zhang, "One
Permutation Hashing", 2012). An empty bin is filled from the first non-empty bin in its own probe
sequence (Shrivastava, "Optimal Densification", 2017). Only a few low bits of each bin are
stored (Li and König, "b-Bit Minwise Hashing", 2010).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from wavetally.llm.documents import limit_arrow_batch_size
from wavetally.llm.words import SHINGLE_WORDS, combine_hashes, mix64, shingles, slices

_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class MinHash:
    """MinHash configuration: `bins` values of `bits` bits each, over shingles of `width` words."""

    bins: int = 256
    bits: int = 4
    width: int = SHINGLE_WORDS

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8) or self.bins % 8 or not 0 < self.bins <= 4096:
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and bins a multiple of 8 up to 4096"
            )

    def fingerprint(self, text: Column) -> Column:
        """Compute a text's bit-packed fingerprint. Nulls and texts with no words all share one."""

        @arrow_udf("binary")
        def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            probes = self._probes()
            for texts in batches:
                packed = (
                    self._pack(self._values(texts[chunk], probes))
                    for chunk in slices(texts)
                )
                yield pa.array(
                    [row.tobytes() for rows in packed for row in rows], pa.binary()
                )

        return fingerprint(text)

    def likeness(self, left_col: Column, right_col: Column) -> Column:
        """Estimate Jaccard similarity in [0, 1] from two fingerprints; null if either is null.

        The estimate is corrected for chance collisions in the low bits of unequal bins.
        """
        collision_prob = 0.5**self.bits
        num_bytes = self.bins * self.bits // 8
        bit_fields = (
            np.arange(256)[:, None] >> np.arange(0, 8, self.bits) & (1 << self.bits) - 1
        )
        zero_field_counts = (bit_fields == 0).sum(axis=1, dtype=np.uint8)

        @arrow_udf("double")
        def estimate_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
            left_bytes, right_bytes = (
                np.frombuffer(
                    b"".join(side.fill_null(bytes(num_bytes)).to_pylist()),
                    dtype=np.uint8,
                )
                for side in (left, right)
            )
            match_rate = (
                zero_field_counts[left_bytes ^ right_bytes]
                .reshape(len(left), num_bytes)
                .sum(axis=1)
                / self.bins
            )
            null_mask = pc.or_(left.is_null(), right.is_null()).to_numpy(
                zero_copy_only=False
            )
            return pa.array(
                np.maximum(match_rate - collision_prob, 0) / (1 - collision_prob),
                mask=null_mask,
            )

        return estimate_similarity(left_col, right_col)

    def _probes(self) -> np.ndarray:
        """Build the probe table: [j, i] = `bins` * (attempt at which bin i probes bin j) + j."""
        bin_ids = np.arange(self.bins, dtype=np.uint64)
        sort_keys = combine_hashes(mix64(bin_ids)[:, None], bin_ids)
        np.fill_diagonal(sort_keys, 0)
        attempts = sort_keys.argsort(axis=0).argsort(axis=0)
        return (attempts * self.bins + np.arange(self.bins)[:, None]).astype(np.uint32)

    def _values(self, texts: pa.Array, probes: np.ndarray) -> np.ndarray:
        hashes, counts = shingles(texts, self.width)
        row_offsets = np.repeat(np.arange(len(texts)) * self.bins, counts)
        min_hashes = np.full((len(texts), self.bins), _EMPTY_BIN, dtype=np.uint64)
        bin_ids = (hashes >> np.uint64(32)).view(np.int64) * self.bins >> 32
        np.minimum.at(min_hashes.reshape(-1), row_offsets + bin_ids, hashes)
        for row in min_hashes:
            non_empty_bins = np.flatnonzero(row != _EMPTY_BIN)
            if 0 < len(non_empty_bins) < self.bins:
                row[:] = row[probes[non_empty_bins].min(axis=0) % self.bins]
        # Salt with the bin index so bins densified from the same value collide independently.
        return combine_hashes(min_hashes, np.arange(self.bins))

    def _pack(self, values: np.ndarray) -> np.ndarray:
        low_bits = values.astype(np.uint8) & (1 << self.bits) - 1
        shifts = np.arange(0, 8, self.bits, dtype=np.uint8)
        byte_groups = low_bits.reshape(len(values), -1, len(shifts))
        return np.bitwise_or.reduce(byte_groups << shifts, axis=2)


def add_fingerprints(docs_df: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Add a `fingerprint` column computed from `text`. Equal texts get equal fingerprints."""
    limit_arrow_batch_size(docs_df.sparkSession)
    return docs_df.withColumn("fingerprint", minhash.fingerprint(col("text")))
