"""Vectorized inference for boosted regression trees, exposed as column functions."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

ROOT_ID = 1
MARGIN_DECIMALS = 9
# Rows are scored in slices of at most this many count matrix cells, which bounds task memory for any model.
_SLICE_CELLS = 1_000_000


class Node(NamedTuple):
    """A split or leaf node. At a split, a row goes left if its bucket count is at most the threshold."""

    node_id: int
    bucket: int | None = None
    threshold: float | None = None
    left_id: int | None = None
    right_id: int | None = None
    prediction: float | None = None
    examples: int | None = None


class Tree(NamedTuple):
    weight: float
    nodes: tuple[Node, ...]

    def splits(self) -> list[Node]:
        return [node for node in self.nodes if node.bucket is not None]

    def depth(self) -> int:
        """Return the maximum depth in splits. Raises ``ValueError`` if a node is missing or has two parents."""
        unvisited = {node.node_id: node for node in self.nodes}
        level, depth = [ROOT_ID], -1
        while level:
            nodes = [unvisited.pop(node_id, None) for node_id in level]
            if None in nodes:
                raise ValueError(
                    f"Tree node {level[nodes.index(None)]} is missing or has two parents."
                )
            level = [
                child
                for n in nodes
                if n.bucket is not None
                for child in (n.left_id, n.right_id)
            ]
            depth += 1
        return depth


def get_split_buckets(trees: Sequence[Tree]) -> list[int]:
    """Return the distinct buckets used in splits, in ascending order."""
    return sorted({node.bucket for tree in trees for node in tree.splits()})


def _tree_to_arrays(tree: Tree, bucket_to_column: np.ndarray) -> tuple:
    """Flatten a tree into parallel arrays. Leaves point to themselves, so all rows take the same number of steps."""
    node_id_to_idx = {node.node_id: idx for idx, node in enumerate(tree.nodes)}
    children = [
        (n.node_id,) * 2 if n.bucket is None else (n.left_id, n.right_id)
        for n in tree.nodes
    ]
    return (
        tree.depth(),
        node_id_to_idx[ROOT_ID],
        bucket_to_column[[node.bucket or 0 for node in tree.nodes]],
        np.array([node.threshold or 0.0 for node in tree.nodes]),
        np.array([node_id_to_idx[child] for pair in children for child in pair]),
        np.array([tree.weight * (node.prediction or 0.0) for node in tree.nodes]),
    )


class _TreeEvaluator(NamedTuple):
    """Executor-side scoring functions. They capture only arrays, so executors don't need this package.

    Counts are stored in row-major order, with one column per split bucket and a final one for all other buckets.
    """

    columns: int
    column_of: np.ndarray
    count: Callable[..., np.ndarray]
    margins: Callable[[Callable[[np.ndarray], np.ndarray], int], np.ndarray]


def _build_tree_evaluator(trees: Sequence[Tree], width: int) -> _TreeEvaluator:
    split_buckets = get_split_buckets(trees)
    num_columns = len(split_buckets) + 1
    bucket_to_column = np.full(width, len(split_buckets))
    bucket_to_column[split_buckets] = np.arange(len(split_buckets))
    tree_arrays = [_tree_to_arrays(tree, bucket_to_column) for tree in trees]

    def count_buckets(buckets: pa.Array, weights: pa.Array | None = None) -> np.ndarray:
        flat_indices = (
            buckets.value_parent_indices().to_numpy() * num_columns
            + bucket_to_column[buckets.flatten()]
        )
        return np.bincount(
            flat_indices,
            None if weights is None else weights.flatten(),
            len(buckets) * num_columns,
        )

    def compute_margins(
        get_counts: Callable[[np.ndarray], np.ndarray], num_rows: int
    ) -> np.ndarray:
        """Return the cumulative margins after each tree. ``get_counts`` maps one column index per row to its count."""
        leaf_values = np.empty((len(tree_arrays), num_rows))
        for tree_idx, (depth, root, columns, thresholds, children, values) in enumerate(
            tree_arrays
        ):
            node_indices = np.full(num_rows, root)
            for _ in range(depth):
                node_indices = children[
                    2 * node_indices
                    + (get_counts(columns[node_indices]) > thresholds[node_indices])
                ]
            leaf_values[tree_idx] = values[node_indices]
        # Adding zero turns -0.0 into 0.0.
        return leaf_values.cumsum(axis=0).round(MARGIN_DECIMALS) + 0.0

    return _TreeEvaluator(num_columns, bucket_to_column, count_buckets, compute_margins)


def build_margin_function(
    trees: Sequence[Tree], width: int, staged: bool = False
) -> Callable[..., Column]:
    """Build a UDF that computes the weighted sum of the trees' leaf predictions, rounded to nine decimals.

    The UDF takes an array of buckets and an optional array of their weights, which default to 1.
    A null array returns null without traversing the trees. With ``staged``, it returns an array of the
    cumulative margins after each tree.

    Traversal is vectorized across the rows of an Arrow batch. Equivalent ``CASE`` expressions would have
    thousands of branches, which are slow to plan and execute.
    """
    num_columns, _, count_buckets, compute_margins = _build_tree_evaluator(trees, width)
    num_stages = len(trees) if staged else 1
    rows_per_slice = max(1, _SLICE_CELLS // num_columns)

    def score_slice(*arrays: pa.Array) -> np.ndarray:
        counts = count_buckets(*arrays)
        row_offsets = np.arange(len(arrays[0])) * num_columns
        return compute_margins(
            lambda columns: counts[row_offsets + columns], len(row_offsets)
        )[-num_stages:].T

    @F.arrow_udf("array<double>" if staged else "double")
    def tree_margin(*arrays: pa.Array) -> pa.Array:
        margins = np.zeros((len(arrays[0]), num_stages))
        null_mask = arrays[0].is_null()
        non_null_rows = np.flatnonzero(arrays[0].is_valid())
        for start in range(0, len(non_null_rows), rows_per_slice):
            rows = non_null_rows[start : start + rows_per_slice]
            margins[rows] = score_slice(*(array.take(rows) for array in arrays))
        if staged:
            return pa.ListArray.from_arrays(
                np.arange(len(margins) + 1) * num_stages,
                margins.ravel(),
                mask=null_mask,
            )
        return pa.array(margins.ravel(), mask=null_mask.to_numpy(zero_copy_only=False))

    return tree_margin


def build_key_token_function(
    trees: Sequence[Tree], width: int
) -> Callable[[Column, Column], Column]:
    """Build a UDF that takes a text's tokens and buckets and finds the most influential token by ablation.

    The UDF returns a struct of the ``margin``, the ``key_token`` whose removal moves the margin furthest towards
    the opposite class, and the resulting ``margin_without``. Ties go to the token that sorts first. The last two
    fields are null if no removal moves the margin in that direction. Bucket counts are computed once per text,
    and each token's occurrences are subtracted during its traversal, so the cost is linear in the text's length.
    """
    num_columns, bucket_to_column, count_buckets, compute_margins = (
        _build_tree_evaluator(trees, width)
    )
    rows_per_slice = max(1, _SLICE_CELLS // num_columns)

    def explain_slice(tokens: pa.Array, buckets: pa.Array) -> pa.Array:
        counts = count_buckets(buckets)
        row_offsets = np.arange(len(buckets)) * num_columns
        margins = compute_margins(
            lambda columns: counts[row_offsets + columns], len(buckets)
        )[-1]
        occurrences = pa.table(
            {
                "row": tokens.value_parent_indices(),
                "token": tokens.flatten(),
                "column": bucket_to_column[buckets.flatten()],
            }
        )
        split_occurrences = occurrences.filter(
            pc.less(occurrences["column"], num_columns - 1)
        )
        candidates = split_occurrences.group_by(
            split_occurrences.column_names, use_threads=False
        ).aggregate([([], "count_all")])
        candidates = candidates.sort_by("token")
        rows, token_columns, token_counts = (
            candidates[name].to_numpy() for name in ("row", "column", "count_all")
        )
        offsets = row_offsets[rows]
        ablated_margins = compute_margins(
            lambda columns: counts[offsets + columns]
            - token_counts * (columns == token_columns),
            len(rows),
        )[-1]

        sign = np.where(margins[rows] > 0, 1, -1)
        order = np.lexsort([sign * ablated_margins, rows])
        order = order[(sign * ablated_margins < sign * margins[rows])[order]]
        explained_rows, first_indices = np.unique(rows[order], return_index=True)
        best_indices = np.full(len(margins), -1)
        best_indices[explained_rows] = order[first_indices]
        best_indices = pa.array(best_indices, mask=best_indices < 0)
        fields = [
            margins,
            candidates["token"].combine_chunks().take(best_indices),
            pa.array(ablated_margins).take(best_indices),
        ]
        return pa.StructArray.from_arrays(
            fields, ["margin", "key_token", "margin_without"], mask=tokens.is_null()
        )

    @F.arrow_udf("struct<margin: double, key_token: string, margin_without: double>")
    def key_token(tokens: pa.Array, buckets: pa.Array) -> pa.Array:
        slice_starts = range(0, len(tokens), rows_per_slice)
        return pa.concat_arrays(
            [
                explain_slice(
                    tokens[start:][:rows_per_slice], buckets[start:][:rows_per_slice]
                )
                for start in slice_starts
            ]
        )

    return key_token
