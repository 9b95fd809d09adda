"""Suffix sorting to a fixed depth by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

import numpy as np

from chatlens.llm.arrays import find_run_offsets

# A suffix index, its bucket and a later suffix's bucket take 21 bits each, so they pack into one integer sort key.
_INDEX_BITS = 21
MAX_BYTES = (1 << _INDEX_BITS) - 1
_GRAM_BYTES = 5


def sort_suffixes(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, sorted by the first ``depth`` bytes, and each suffix's bucket pointer.

    ``data`` may contain at most ``MAX_BYTES`` bytes.

    A bucket holds the suffixes that share the prefix sorted so far, and its pointer is its end position in the
    suffix array. Suffixes are initially bucketed by q-gram. If suffixes share ``d`` bytes, the pointers of the
    suffixes ``d`` bytes later order them by ``2d`` bytes (prefix doubling). Each pass sorts by the pointers from
    the previous pass and skips singleton buckets. The last offset is capped, so two suffixes end up in the same
    bucket if and only if their first ``depth`` bytes match.
    """
    if len(data) > MAX_BYTES:
        raise ValueError(
            f"At most {MAX_BYTES} bytes can be sorted at once, not {len(data)}."
        )
    suffixes = np.arange(len(data))
    pointers = np.zeros(len(data) + depth, np.int64)
    sorted_depth = min(_GRAM_BYTES, depth)
    tied_positions = _refine_buckets(
        suffixes,
        pointers,
        np.arange(len(data)),
        _encode_prefixes(data, sorted_depth) << _INDEX_BITS | suffixes,
    )
    while sorted_depth < depth and len(tied_positions):
        offset = min(sorted_depth, depth - sorted_depth)
        tied_suffixes = suffixes[tied_positions]
        keys = (
            pointers[tied_suffixes] << _INDEX_BITS | pointers[offset:][tied_suffixes]
        ) << _INDEX_BITS | tied_suffixes
        tied_positions = _refine_buckets(suffixes, pointers, tied_positions, keys)
        sorted_depth = sorted_depth + offset
    return suffixes, pointers[: len(data)]


def _encode_prefixes(data: np.ndarray, width: int) -> np.ndarray:
    """Encode the first ``width`` bytes of each suffix as a base-257 integer, with 0 as the end-of-data sentinel."""
    digits = np.append(data.astype(np.int64) + 1, np.zeros(width, np.int64))
    codes = np.zeros(len(data), np.int64)
    for offset in range(width):
        codes *= 257
        codes += digits[offset : offset + len(data)]
    return codes


def _refine_buckets(
    suffixes: np.ndarray, pointers: np.ndarray, positions: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Sort the suffixes at ``positions`` by key and update their pointers in place. Return the positions still tied."""
    keys.sort()
    sorted_suffixes = keys & MAX_BYTES
    bucket_offsets = find_run_offsets(keys >> _INDEX_BITS)
    bucket_sizes = np.diff(bucket_offsets)
    suffixes[positions] = sorted_suffixes
    pointers[sorted_suffixes] = np.repeat(
        positions[bucket_offsets[1:] - 1] + 1, bucket_sizes
    )
    return np.delete(positions, bucket_offsets[:-1][bucket_sizes == 1])
