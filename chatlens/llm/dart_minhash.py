"""DartMinHash signatures for weighted sets (Christiani, 2020).

Each element seeds a unit-density Poisson process over the (weight, rank) plane, whose points are called darts.
Darts are derived by hashing the element, so they are identical across sets. A dart hits a set if it lies below
the set's weight for that element. Each dart maps to one signature bucket, which keeps the lowest-ranked hit. The
probability that two sets match in a bucket equals their weighted Jaccard similarity. Only low-rank darts are
generated, so the cost is about ``length * log(length)`` plus the number of elements, rather than their product.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np

from chatlens.llm.arrays import GOLDEN_RATIO_64, expand_segments, mix64, rehash
from chatlens.llm.words import WeightedSets

# Poisson(1) quantiles: the number of darts in a unit cell, indexed by the top 16 bits of the cell's hash.
_DART_COUNTS = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(10)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)


def compute_signatures(sets: WeightedSets, length: int) -> np.ndarray:
    """Return one signature row per set, holding the minimum dart rank in each bucket.

    A rank also identifies its dart. Sets with zero total weight get infinite ranks.
    """
    n_sets = len(sets.bounds) - 1
    set_ids = np.repeat(np.arange(n_sets), np.diff(sets.bounds))
    total_weights = np.bincount(set_ids, sets.weights, n_sets)
    min_ranks = np.full((n_sets, length), np.inf)
    expected_hits = length * (math.log(length) + 2)
    while len(
        pending_idx := np.flatnonzero(
            (np.isinf(min_ranks).any(axis=1) & (total_weights > 0))[set_ids]
        )
    ):
        rank_limits = expected_hits / total_weights[set_ids[pending_idx]]
        for element_idx, ranks, dart_hashes in _generate_darts(
            sets.elements[pending_idx], sets.weights[pending_idx], rank_limits
        ):
            buckets = ((dart_hashes & 0xFFFFFFFF) * length >> 32).astype(np.int64)
            np.minimum.at(
                min_ranks.reshape(-1),
                set_ids[pending_idx[element_idx]] * length + buckets,
                ranks,
            )
        expected_hits *= 2
    return min_ranks


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the element indices, ranks and hashes of the darts below each element's weight and rank limit.

    Region (i, j) starts at weight 2^i - 1 and rank 2^j - 1 and extends to the next region. It is divided into
    2^j columns and 2^i rows, so each cell has unit area and few cells are needed to cover any weight and limit.
    """
    weight_active_idx = np.arange(len(elements))
    for i in count():
        active_idx = weight_active_idx = weight_active_idx[
            weights[weight_active_idx] > 2**i - 1
        ]
        if not len(weight_active_idx):
            return
        for j in count():
            active_idx = active_idx[rank_limits[active_idx] > 2**j - 1]
            if not len(active_idx):
                break
            cell_height = 2.0 ** (j - i)
            weight_extents = (weights[active_idx] - (2**i - 1)) * cell_height
            rank_extents = (rank_limits[active_idx] - (2**j - 1)) / cell_height
            seeds = rehash(elements[active_idx], i << 8 | j)
            seed_idx, rank_offsets, dart_hashes = _generate_region_darts(
                seeds, np.minimum(weight_extents, 2**j), np.minimum(rank_extents, 2**i)
            )
            yield active_idx[
                seed_idx
            ], 2**j - 1 + rank_offsets * cell_height, dart_hashes


def _generate_region_darts(
    seeds: np.ndarray, weight_extents: np.ndarray, rank_extents: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the seed indices, rank offsets and hashes of one region's darts within each seed's rectangle.

    Extents and offsets are measured in cells.
    """
    n_columns = np.ceil(weight_extents).astype(np.int64)
    n_rows = np.ceil(rank_extents).astype(np.int64)
    seed_idx, cell_pos = expand_segments(n_columns * n_rows)
    row, column = np.divmod(cell_pos, n_columns[seed_idx])
    cell_hashes = mix64(seeds[seed_idx] + (row << 32 | column).view(np.uint64))
    cell_idx, dart_idx = expand_segments(
        _DART_COUNTS[(cell_hashes >> 48).view(np.int64)]
    )
    rank_hashes = mix64(
        cell_hashes[cell_idx]
        + (dart_idx + 1).view(np.uint64) * np.uint64(GOLDEN_RATIO_64)
    )
    dart_hashes = mix64(rank_hashes)
    seed_idx = seed_idx[cell_idx]
    rank_offsets = row[cell_idx] + (rank_hashes >> 11).view(np.int64) * 2.0**-53
    weight_offsets = column[cell_idx] + (dart_hashes >> 32).view(np.int64) * 2.0**-32
    hit_idx = np.flatnonzero(
        (rank_offsets < rank_extents[seed_idx])
        & (weight_offsets < weight_extents[seed_idx])
    )
    return seed_idx[hit_idx], rank_offsets[hit_idx], dart_hashes[hit_idx]
