"""Text features for the quality ranker: character n-grams, word and line statistics, and repetition."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from chatlens.llm.arrays import (
    flatten_bytes,
    key_change_mask,
    expand_segments,
    rolling_hashes,
)
from chatlens.llm.gram_counts import compute_gram_profiles
from chatlens.llm.words import split_words

_GRAM_BITS = 9
_LONGEST_WORD = 20
# Word n-gram sizes used to measure repetition.
_REPEAT_WIDTHS = (1, 2, 5)
# Each step gives one saturating length feature: word count / (word count + step).
_LENGTH_STEPS = (5, 20, 50, 200, 1000)

NUM_GRAM_FEATURES = 1 << _GRAM_BITS
NUM_FEATURES = (
    NUM_GRAM_FEATURES + _LONGEST_WORD + len(_REPEAT_WIDTHS) + len(_LENGTH_STEPS) + 2
)


def extract_quality_features(texts: pa.Array) -> np.ndarray:
    """Return ``NUM_FEATURES`` values in [0, 1] per text, computed over the full text. Null is treated as empty."""
    words = split_words(texts)
    word_counts = np.diff(words.bounds)
    doc_idx = expand_segments(word_counts)[0]
    divisor = np.maximum(word_counts, 1)[:, None]
    bin_idx = (
        doc_idx * _LONGEST_WORD
        + np.minimum(words.ends - words.begins, _LONGEST_WORD)
        - 1
    )
    word_length_counts = np.bincount(
        bin_idx, minlength=len(texts) * _LONGEST_WORD
    ).reshape(-1, _LONGEST_WORD)
    ngram_repeats = np.column_stack(
        [
            _count_repeated_ngrams(words.hashes, words.bounds, width)
            for width in _REPEAT_WIDTHS
        ]
    )
    consecutive_repeats = np.bincount(
        doc_idx[~key_change_mask(doc_idx, words.hashes)], minlength=len(texts)
    )[:, None]
    data, offsets = flatten_bytes(texts)
    line_breaks = np.diff(np.searchsorted(np.flatnonzero(data == ord("\n")), offsets))[
        :, None
    ]
    return np.hstack(
        [
            compute_gram_profiles(texts, 2, _GRAM_BITS),
            np.sqrt(word_length_counts / divisor),
            ngram_repeats / divisor,
            consecutive_repeats / divisor,
            word_counts[:, None] / np.add.outer(word_counts, _LENGTH_STEPS),
            np.sqrt(np.minimum(line_breaks / divisor, 1)),
        ],
        dtype=np.float32,
    )


def _count_repeated_ngrams(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> list[int]:
    """Count the n-grams of ``width`` words in each text that duplicate an earlier n-gram in the same text."""
    ngram_hashes = rolling_hashes(word_hashes, width)
    ngrams_by_doc = (
        ngram_hashes[start : max(start, stop - width + 1)]
        for start, stop in pairwise(offsets.tolist())
    )
    return [
        len(ngrams) - np.count_nonzero(key_change_mask(np.sort(ngrams)))
        for ngrams in ngrams_by_doc
    ]
