"""Compact windows (Peng, Wang and Deng, 2023): a space-efficient representation of all passage min-hashes.

In the Cartesian tree of a text's token hashes, each node is the minimum of its subtree. Every passage that lies
in the subtree and contains the node therefore has the same min-hash, and one *window* represents all of them.
Passages have ``width`` tokens and are identified by their start position, so a window is an interval of passages.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from chatlens.llm.arrays import sizes_to_offsets, key_change_mask, find_run_offsets

# Number of passage pairs compared per batch.
_PAIR_BATCH_SIZE = 2048


class CompactWindows(NamedTuple):
    """Intervals of passages, ``first`` to ``last``, whose min-hash is the hash of the token at ``centre``."""

    centre: np.ndarray
    first: np.ndarray
    last: np.ndarray


def compact_windows(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> tuple[CompactWindows, np.ndarray]:
    """Return the compact windows of the texts spanning ``[starts, ends)`` and the tree node count of each window.

    All trees are built together, one level per pass, skipping subtrees shorter than a passage. This leaves about
    ``2 / width`` windows per token. Tied minima split their subtree in the same pass, and those less than ``width``
    apart share a window, so periodic text increases neither the tree depth nor the window count.
    """
    levels = [np.empty((4, 0), np.int64)]
    while (fits_passage := ends - starts >= width).any():
        starts = starts[fits_passage]
        ends = ends[fits_passage]
        sizes = ends - starts
        offsets = sizes_to_offsets(sizes)
        positions = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
        values = hashes[positions]
        min_idx = np.flatnonzero(
            values == np.repeat(np.minimum.reduceat(values, offsets[:-1]), sizes)
        )
        roots = positions[min_idx]
        tree_ids = np.searchsorted(offsets, min_idx, "right") - 1
        tree_offsets = find_run_offsets(tree_ids)
        left_starts = np.where(
            key_change_mask(tree_ids), starts[tree_ids], np.roll(roots, 1) + 1
        )

        group_offsets = find_run_offsets(
            tree_ids, (roots - roots[tree_offsets[tree_ids]]) // width
        )
        head = group_offsets[:-1]
        tail = group_offsets[1:] - 1
        first = np.maximum(left_starts[head], roots[head] - width + 1)
        last = np.minimum(roots[tail], ends[tree_ids[tail]] - width)
        levels.append(
            np.stack([roots[head], first, last, np.diff(group_offsets)])[
                :, first <= last
            ]
        )
        starts = np.append(left_starts, roots[tree_offsets[1:] - 1] + 1)
        ends = np.append(roots, ends)
    *fields, node_counts = np.hstack(levels)
    order = np.argsort(fields[0])
    return CompactWindows(*(field[order] for field in fields)), node_counts[order]


def overlay_intervals(
    first: np.ndarray, last: np.ndarray, function_ids: np.ndarray, n_functions: int
) -> np.ndarray:
    """Join intervals across hash functions. Intervals of the same function must not overlap.

    Returns a matrix with one row per hash function and one column per distinct start point. Each entry is the
    index of that function's interval covering the point, or -1 if there is none.
    """
    points = np.unique(first)
    coverage = np.full((n_functions, len(points)), -1)
    for function_id, row in enumerate(coverage):
        interval_idx = np.flatnonzero(function_ids == function_id)
        if len(interval_idx):
            interval_idx = interval_idx[np.argsort(first[interval_idx])]
            candidate_idx = interval_idx[
                np.searchsorted(first[interval_idx], points, "right") - 1
            ]
            row[:] = np.where(
                (first[candidate_idx] <= points) & (points <= last[candidate_idx]),
                candidate_idx,
                -1,
            )
    return coverage


def find_colliding_windows(
    coverage: np.ndarray,
    is_eligible: np.ndarray,
    source_ids: np.ndarray,
    source_windows: CompactWindows,
    min_collisions: int,
) -> np.ndarray:
    """Return the indices of windows involved in a passage pair with at least ``min_collisions`` equal min-hashes.

    Each eligible window has a match in ``source_windows``, from the text given by ``source_ids``. Windows in the
    same column of ``coverage`` overlap in their own text. They count towards the same passage pair if their
    matches also overlap in a single source text.
    """
    is_valid = (coverage >= 0) & is_eligible[coverage]
    sources = source_ids[coverage]
    starts = source_windows.first[coverage]
    ends = source_windows.last[coverage]
    is_selected = np.zeros(len(is_eligible), bool)
    for row in range(len(coverage)):
        collides = (
            is_valid
            & is_valid[row]
            & (sources == sources[row])
            & (starts <= starts[row])
            & (starts[row] <= ends)
        )
        is_selected[coverage[collides & (collides.sum(axis=0) >= min_collisions)]] = (
            True
        )
    return np.flatnonzero(is_selected)


def compare_passages(
    query_tokens: np.ndarray,
    query_starts: np.ndarray,
    source_tokens: np.ndarray,
    source_starts: np.ndarray,
    width: int,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the exact Jaccard similarity of each pair of query and source passages.

    For pairs that reach the threshold, also return the number of leading and trailing query tokens that do not
    occur in the source passage.
    """
    similarity = np.ones(len(query_starts))
    head_trim, tail_trim = np.zeros((2, len(query_starts)), np.int64)
    for batch_start in range(0, len(query_starts), _PAIR_BATCH_SIZE):
        left = sliding_window_view(query_tokens, width)[
            query_starts[batch_start : batch_start + _PAIR_BATCH_SIZE]
        ]
        right = sliding_window_view(source_tokens, width)[
            source_starts[batch_start : batch_start + _PAIR_BATCH_SIZE]
        ]
        mismatch_idx = np.flatnonzero((left != right).any(axis=1))
        left = left[mismatch_idx]
        right = right[mismatch_idx]
        pair_idx = batch_start + mismatch_idx
        union_size = _count_distinct_per_row(np.hstack([left, right]))
        similarity[pair_idx] = (
            _count_distinct_per_row(left) + _count_distinct_per_row(right) - union_size
        ) / union_size
        # Passages with matching first and last tokens need no trimming.
        needs_trim = (similarity[pair_idx] >= threshold) & (
            (left[:, 0] != right[:, 0]) | (left[:, -1] != right[:, -1])
        )
        is_shared = (left[needs_trim, :, None] == right[needs_trim, None, :]).any(
            axis=2
        )
        head_trim[pair_idx[needs_trim]], tail_trim[pair_idx[needs_trim]] = (
            is_shared.argmax(axis=1),
            is_shared[:, ::-1].argmax(axis=1),
        )
    return similarity, head_trim, tail_trim


def _count_distinct_per_row(rows: np.ndarray) -> np.ndarray:
    rows = np.sort(rows, axis=1)
    return 1 + np.count_nonzero(rows[:, 1:] != rows[:, :-1], axis=1)
