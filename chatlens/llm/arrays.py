"""NumPy and Arrow building blocks for the code that runs inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_FACTORS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

# Text is worked on in slices of about this size, so that the arrays made from it stay in the CPU's cache.
SLICE_BYTES = 256 * 1024


def configure_malloc() -> None:
    """Let this process reuse the memory of one slice's arrays for the next, instead of faulting it in again.

    glibc returns free memory to the system once it exceeds twice the largest block freed so far, up to 32 MB.
    """
    np.empty(30 * 1024 * 1024, np.uint8)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one."""
    values = values ^ (values >> 30)
    values *= _MIX_FACTORS[0]
    values ^= values >> 27
    values *= _MIX_FACTORS[1]
    values ^= values >> 31
    return values


def rehash(values: np.ndarray, seed: int) -> np.ndarray:
    """The values under hash function number ``seed``."""
    return mix64(values + np.uint64((seed + 1) * GOLDEN_RATIO_64 % 2**64))


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A scrambled polynomial hash of every ``width`` consecutive values. Each pass doubles the width covered."""
    if len(values) < width:
        return np.empty(0, np.uint64)
    hashes = values = values.astype(np.uint64, copy=False)
    covered = 1
    for bit in f"{width:b}"[1:]:
        doubled = hashes[:-covered] * np.uint64(pow(GOLDEN_RATIO_64, covered, 2**64))
        doubled += hashes[covered:]
        hashes, covered = doubled, 2 * covered
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(GOLDEN_RATIO_64) + values[covered:]
            covered = covered + 1
    return mix64(hashes)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these sizes begin, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_segments(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every member of pieces of these sizes, the number of its piece and its place in that piece."""
    pieces = np.repeat(np.arange(len(sizes)), sizes)
    return pieces, np.arange(len(pieces)) - sizes_to_offsets(sizes)[pieces]


def key_change_mask(*keys: np.ndarray) -> np.ndarray:
    """True for the first row and wherever any key differs from the row before."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return changed


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Where the runs of equal keys begin, followed by the number of rows."""
    return np.append(np.flatnonzero(key_change_mask(*keys)), len(keys[0]))


def find_merged_interval_starts(
    begins: np.ndarray, ends: np.ndarray, *keys: np.ndarray
) -> np.ndarray:
    """The rows that open a union of touching intervals. Rows are sorted by the keys, then by ``begins``."""
    lift = np.cumsum(key_change_mask(*keys)) << 32
    opens = np.ones(len(begins), bool)
    opens[1:] = (begins + lift)[1:] > np.maximum.accumulate(ends + lift)[:-1]
    return np.flatnonzero(opens)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array, end to end, and the bounds of its values. Null counts as empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def build_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes between consecutive bounds as an Arrow array, without copying them."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The items of a list array, end to end, and the bounds of its lists. Null counts as empty."""
    return lists.flatten(), sizes_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def build_list_array(items: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), items)


def slice_by_size(sizes: np.ndarray, budget: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive rows that stay within the budget but for the last of them."""
    for start, stop in pairwise(
        find_run_offsets(sizes_to_offsets(sizes)[:-1] // budget).tolist()
    ):
        yield slice(start, stop)


def slice_by_text_size(
    texts: pa.Array, budget: int = SLICE_BYTES, row_bytes: int = 0
) -> Iterator[slice]:
    """``portions`` of texts, where each text counts ``row_bytes`` more than its length."""
    return slice_by_size(np.diff(flatten_bytes(texts)[1]) + row_bytes, budget)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, text: str
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by ``key`` into small ones that split no group. The caller bounds groups."""
    rest = None
    for batch in filter(len, batches):
        rows = batch if rest is None else pa.concat_batches([rest, batch])
        groups = find_run_offsets(rows[key].to_numpy())
        *finished, last = slice_by_size(np.diff(flatten_bytes(rows[text])[1][groups]))
        for part in finished:
            yield rows[groups[part.start] : groups[part.stop]]
        rest = rows[groups[last.start] :]
    if rest is not None:
        yield rest
