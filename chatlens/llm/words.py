"""Vectorised word splitting and shingling for batches of texts, using 64-bit hashes."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from chatlens.llm.arrays import (
    sizes_to_offsets,
    flatten_bytes,
    expand_segments,
    mix64,
    rolling_hashes,
    find_run_offsets,
)

SHINGLE_WORDS = 5
# Code points with the Unicode White_Space property.
WHITE_SPACE = (
    *b"\t\n\v\f\r ",
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_MULTIBYTE_SPACES = [chr(space).encode() for space in WHITE_SPACE if space > 0x7F]
# Longer words are rare, so they are hashed individually instead of in vectorised eight-byte passes.
_SHORT_WORD_BYTES = 32


class Words(NamedTuple):
    """Hashed words, where text ``i`` spans ``bounds[i]:bounds[i + 1]``. Byte offsets are relative to each text."""

    hashes: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class WeightedSets(NamedTuple):
    """Weighted sets, where set ``i`` contains the distinct values ``elements[bounds[i]:bounds[i + 1]]``."""

    elements: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts on Unicode whitespace, including non-breaking spaces, and on ASCII control characters."""
    data, text_offsets = flatten_bytes(texts)
    is_word_byte = _word_byte_mask(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[text_offsets] = False
    begins = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    word_offsets = np.searchsorted(begins, text_offsets)
    text_starts = np.repeat(text_offsets[:-1], np.diff(word_offsets))
    return Words(
        _hash_words(data, begins, ends),
        begins - text_starts,
        ends - text_starts,
        word_offsets,
    )


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that belong to words."""
    is_word_byte = data > ord(" ")
    starts = np.flatnonzero(data >= _MULTIBYTE_SPACES[0][0])
    starts = starts[np.isin(data[starts], [space[0] for space in _MULTIBYTE_SPACES])]
    packed_bytes = data[starts].astype(np.int32)
    for size in (2, 3) if len(starts) else ():
        packed_bytes = packed_bytes << 8 | data.take(starts + size - 1, mode="clip")
        space_starts = starts[
            np.isin(
                packed_bytes,
                [int.from_bytes(space, "big") for space in _MULTIBYTE_SPACES],
            )
        ]
        is_word_byte.put(space_starts[:, None] + np.arange(size), False, mode="clip")
    return is_word_byte


def _hash_words(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    padded = np.append(data, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=1)
    sizes = ends - begins
    hashes = sizes.astype(np.uint64)
    pending = np.arange(len(sizes))
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        remaining_bytes = sizes[pending] - offset
        excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
        hashes[pending] = mix64(
            mix64(hashes[pending])
            + (uint64_view[begins[pending] + offset] << excess_bits)
        )
        pending = pending[remaining_bytes > 8]
    for word_idx in pending:
        hashes[word_idx] = xxhash.xxh3_64_intdigest(
            data[begins[word_idx] : ends[word_idx]]
        )
    return hashes


def count_shingles(texts: pa.Array, width: int = SHINGLE_WORDS) -> WeightedSets:
    """Count each text's lowercased shingles. A text with fewer than ``width`` words forms a single shingle."""
    words = split_words(pc.utf8_lower(texts))
    word_counts = np.diff(words.bounds)
    padding = np.maximum(width - word_counts, 0)
    padded = np.insert(words.hashes, np.repeat(words.bounds[1:], padding), 0)
    shingle_counts = word_counts + padding - width + 1
    text_idx, local_pos = expand_segments(shingle_counts)
    shingles = rolling_hashes(padded, width)[
        sizes_to_offsets(word_counts + padding)[text_idx] + local_pos
    ]
    offsets = sizes_to_offsets(shingle_counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    run_offsets = find_run_offsets(text_idx, shingles)
    return WeightedSets(
        shingles[run_offsets[:-1]],
        np.diff(run_offsets),
        np.searchsorted(run_offsets, offsets),
    )
