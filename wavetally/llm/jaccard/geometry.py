"""Voronoi partitioning and exact pairwise comparison of a single region, for use inside tasks.

Jaccard distance (one minus the similarity) is a metric. Each document is assigned to its nearest
pivot. If x is assigned to p and is within radius r of y, the triangle inequality puts y at most 2r
farther from p than from its own pivot. Replicating the documents in that window into p's region
therefore preserves every link. See Jacox and Samet, "Metric Space Similarity Joins" (2008).

A region is a table of `doc_id`, `shingles`, `weight` (the number of documents a row represents),
and two columns that ensure each pair is counted in exactly one region. `earlier` lists a document's
preceding neighbourhoods, and `guest` is a bitmask of the levels at which the row is a replica.
Documents that overlap in either column are compared in another region.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wavetally.llm.words import (
    SHINGLE_WORDS,
    combine_hashes,
    mix64,
    sizes_to_offsets,
    find_run_starts,
    explode_indices,
)

LINK_SCHEMA = "doc_id bigint, root bigint, links bigint"

# A split is accepted if its subregions contain at most this fraction of the original pair count.
MAX_SPLIT_COST_RATIO = 0.7

# `guest` has 63 bits, two of them reserved for tiles. Deeper regions are compared without splitting.
MAX_LEVEL = 60

_EPSILON = 1e-9
_LOW_DOC_FREQUENCY = 8
_COLUMNS_PER_PRODUCT = 1024


@dataclass(frozen=True)
class JoinSettings:
    """Documents link if their `width`-word shingles have at least `percent` Jaccard similarity.

    The other settings only affect performance. A region is split by up to `pivots` pivots until it
    has at most `leaf_documents`. One task handles a region of up to `region_load`, where each
    document costs its shingle count plus `document_load`. A task counts about `bucket_shingles`
    shingles at a time, and `hot_documents` is the minimum document frequency for salting a shingle
    across tasks.
    """

    percent: int = 80
    width: int = SHINGLE_WORDS
    pivots: int = 8
    leaf_documents: int = 16
    region_load: int = 1 << 20
    document_load: int = 1 << 10
    bucket_shingles: int = 1 << 19
    hot_documents: int = 500

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be above 0 and at most 100")


def compute_pivot_distances(region: pa.Table, pivots: pa.Table) -> np.ndarray:
    """Return the Jaccard distance matrix, with a row per document and a column per pivot."""
    hashes, sizes = _unpack_shingles(region)
    columns = []
    for packed in pivots["shingles"].to_pylist():
        pivot = np.frombuffer(packed, dtype=np.uint64)
        overlap = _count_shared_shingles(pivot, hashes, sizes)
        columns.append(1 - overlap / (sizes + len(pivot) - overlap))
    return np.column_stack(columns)


def is_central(region: pa.Table, pivots: pa.Table, percent: int) -> np.ndarray:
    """Flag documents so close to the pivots' consensus shingle set that any two of them must link.

    Two sets link if their symmetric difference is at most (100 - percent) / (100 + percent) of their
    summed sizes. The size of the symmetric difference is also a metric, so it is enough for each
    set to differ from the centre by at most that fraction of its own size.
    """
    shingles, counts = np.unique(_unpack_shingles(pivots)[0], return_counts=True)
    centre = shingles[2 * counts >= counts.max()]
    hashes, sizes = _unpack_shingles(region)
    symmetric_diff = (
        sizes + len(centre) - 2 * _count_shared_shingles(centre, hashes, sizes)
    )
    return (100 + percent) * symmetric_diff <= (100 - percent) * sizes


def split_voronoi_regions(
    region: pa.Table, pivots: pa.Table, level: int, settings: JoinSettings
) -> list[pa.Table]:
    """Return a subregion per pivot: its own documents plus in-window replicas from later pivots."""
    distances = compute_pivot_distances(region, pivots)
    nearest = distances.argmin(axis=1)
    window = 2 * (1 - settings.percent / 100) + _EPSILON
    in_window = distances - distances.min(axis=1, keepdims=True) <= window
    replica_bits = region["guest"].to_numpy()
    column_index = region.column_names.index("guest")
    subregions = []
    for pivot in range(len(pivots)):
        updated_bits = pa.array(
            replica_bits | (nearest != pivot).astype(np.int64) << level
        )
        is_member = in_window[:, pivot] & (nearest >= pivot)
        subregions.append(
            region.set_column(column_index, "guest", updated_bits).filter(is_member)
        )
    return subregions


def join_region(
    region: pa.Table, level: int, settings: JoinSettings
) -> Iterator[pa.Table]:
    """Split a region recursively while that saves enough work, then compare pairs in each leaf."""
    if len(region) > settings.leaf_documents and level < MAX_LEVEL:
        order = np.argsort(
            combine_hashes(mix64(region["doc_id"].to_numpy().view(np.uint64)), level)
        )
        subregions = split_voronoi_regions(
            region, region.take(order[: settings.pivots]), level, settings
        )
        if (
            sum(len(subregion) ** 2 for subregion in subregions)
            <= MAX_SPLIT_COST_RATIO * len(region) ** 2
        ):
            for subregion in filter(len, subregions):
                yield from join_region(subregion, level + 1, settings)
            return
    yield _compare_all_pairs(region, settings.percent)


def compute_intersection_sizes(items: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return pairwise intersection sizes of concatenated sets. Only the strict upper triangle is valid."""
    order = np.argsort(items, kind="stable")
    items = items[order]
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order]
    counts = np.diff(find_run_starts(items), append=len(items))
    overlap = np.zeros((len(sizes), len(sizes)), dtype=np.int32)

    is_rare = np.repeat((counts > 1) & (counts <= _LOW_DOC_FREQUENCY), counts)
    rare_items = items[is_rare]
    rows = set_ids[is_rare]
    for lag in range(1, min(_LOW_DOC_FREQUENCY, len(sizes))):
        matches = np.flatnonzero(rare_items[lag:] == rare_items[:-lag])
        np.add.at(
            overlap.reshape(-1),
            rows[matches] * len(sizes) + rows[matches + lag],
            np.int32(1),
        )

    is_common = counts > _LOW_DOC_FREQUENCY
    rows, (columns, _) = set_ids[np.repeat(is_common, counts)], explode_indices(
        counts[is_common]
    )
    starts = find_run_starts(columns // _COLUMNS_PER_PRODUCT).tolist()
    for chunk in map(slice, starts, [*starts[1:], len(columns)]):
        chunk_columns = columns[chunk] % _COLUMNS_PER_PRODUCT
        incidence = np.zeros((len(sizes), chunk_columns[-1] + 1), dtype=np.float32)
        incidence[rows[chunk], chunk_columns] = 1
        np.add(overlap, incidence @ incidence.T, out=overlap, casting="unsafe")
    return overlap


def _unpack_shingles(region: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    packed = region["shingles"].to_pylist()
    sizes = np.array([len(blob) // 8 for blob in packed], dtype=np.int64)
    return np.frombuffer(b"".join(packed), dtype=np.uint64), sizes


def _count_shared_shingles(
    reference: np.ndarray, hashes: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    in_reference = (
        reference.take(np.searchsorted(reference, hashes), mode="clip") == hashes
    )
    return np.add.reduceat(in_reference, sizes_to_offsets(sizes)[:-1], dtype=np.int64)


def _compare_all_pairs(region: pa.Table, percent: int) -> pa.Table:
    """Return each linked document's local link count and component `root`, without emitting pairs."""
    ids, replica_bits, weight = (
        region[name].to_numpy() for name in ("doc_id", "guest", "weight")
    )
    earlier = region["earlier"].combine_chunks()
    adjacency = (
        compute_intersection_sizes(
            earlier.flatten().to_numpy(), pc.list_value_length(earlier).to_numpy()
        )
        == 0
    )
    hashes, sizes = _unpack_shingles(region)
    for row, overlap in enumerate(compute_intersection_sizes(hashes, sizes)):
        is_similar = np.int64(100 + percent) * overlap >= percent * (sizes + sizes[row])
        adjacency[row] &= is_similar & (replica_bits & replica_bits[row] == 0)
    adjacency = np.triu(adjacency, 1)
    adjacency |= adjacency.T
    links = np.array(
        [weight[neighbours].sum() for neighbours in adjacency], dtype=np.int64
    )
    result = pa.table(
        {"doc_id": ids, "root": _find_component_roots(adjacency, ids), "links": links}
    )
    return result.filter(links > 0)


def _find_component_roots(adjacency: np.ndarray, ids: np.ndarray) -> np.ndarray:
    roots = ids.copy()
    unvisited = adjacency.any(axis=1)
    for start in np.argsort(ids):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = ids[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
