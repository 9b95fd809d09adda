"""Shared byte-level BPE utilities for loading tokenizer files and caching word encodings."""

import json
import os
import string
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa

from chatlens.llm.arrays import (
    build_binary_array,
    flatten_bytes,
    build_list_array,
    flatten_lists,
)
from chatlens.llm.words import WHITE_SPACE

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Texts are encoded in slices of this size.
ENCODE_BATCH_BYTES = 4 * 1024 * 1024
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_BYTES = 16 * 1024 * 1024


def read_tokenizer(path: str | None = None) -> str:
    """Return the JSON text of a tokenizer file, by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.

    Only the driver needs the file. Raises ``ValueError`` unless the tokenizer is plain byte-level BPE.
    """
    tokenizer_json = Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "Only byte-level BPE without normalisation, prefixes or suffixes is supported."
        )
    return tokenizer_json


def build_byte_adjacency_table(tokens: Iterable[bytes]) -> np.ndarray:
    """Build a 256 x 256 boolean table marking the byte pairs that are adjacent in any token."""
    data, offsets = flatten_bytes(pa.array(tokens, pa.binary()))
    second_byte_pos = np.setdiff1d(np.arange(len(data)), offsets, assume_unique=True)
    is_adjacent = np.zeros((256, 256), bool)
    is_adjacent[data[second_byte_pos - 1], data[second_byte_pos]] = True
    return is_adjacent


def split_at_byte_pairs(
    texts: pa.Array, boundary_table: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts between the bytes of each pair marked in ``boundary_table``.

    Returns the fragments and each text's offsets into the fragment array.
    """
    data, offsets = flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = boundary_table.reshape(-1)[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    is_boundary[offsets] = True
    fragment_offsets = np.flatnonzero(is_boundary)
    return build_binary_array(data, fragment_offsets), np.searchsorted(
        fragment_offsets, offsets
    )


def concatenate_encodings(
    encodings: pa.Array, fragment_idx: pa.Array, offsets: np.ndarray
) -> pa.Array:
    """Build each text's token ids by looking up its fragments in ``encodings`` and concatenating the results."""
    ids, fragment_offsets = flatten_lists(encodings.take(fragment_idx))
    return build_list_array(ids, fragment_offsets[offsets])


def build_word_boundary_table(special_tokens: Iterable[str]) -> np.ndarray:
    """Build a table of the byte pairs that the split pattern always separates, regardless of context.

    These are whitespace after non-whitespace, and an ASCII non-letter after an ASCII letter.
    """
    letters = list(string.ascii_letters.encode())
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[:, list(string.whitespace.encode())] = True
    is_boundary[[chr(space).encode()[-1] for space in WHITE_SPACE]] = False
    is_boundary[np.ix_(letters, np.setdiff1d(np.arange(128), letters))] = True
    return is_boundary & ~build_byte_adjacency_table(
        [token.encode() for token in special_tokens]
    )


class WordCache:
    """Text encoder that caches word encodings and calls ``encode_words`` only on cache misses.

    A full cache evicts its newer half, because the older half holds the frequent words.
    """

    def __init__(
        self,
        encode_words: Callable[[pa.Array], pa.Array],
        special_tokens: Iterable[str],
    ):
        self._encode_words = encode_words
        self._borders = build_word_boundary_table(special_tokens)
        self._words = pa.array([], pa.large_binary())
        self._encodings = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.Array:
        words, offsets = split_at_byte_pairs(texts, self._borders)
        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = dict_encoded.dictionary
        if len(self._words) > n_cached:
            new_encodings = self._encode_words(
                self._words[n_cached:].cast(pa.large_string())
            )
            self._encodings = pa.concat_arrays([self._encodings, new_encodings])
        ids = concatenate_encodings(
            self._encodings, dict_encoded.indices[n_cached:], offsets
        )
        while (
            len(self._words) > _MAX_CACHED_WORDS
            or self._words.nbytes > _MAX_CACHED_BYTES
        ):
            half = len(self._words) // 2
            self._words, self._encodings = self._words[:half], self._encodings[:half]
        return ids
