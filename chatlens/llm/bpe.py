"""Byte-level BPE encoding and decoding, using forced-boundary splitting to speed up encoding.

Every merge produces a vocabulary token, so adjacent bytes that never occur together in a token cannot be merged,
and the fragments on either side can be encoded independently. Fragments are short and repeat far more often than
words, so each distinct fragment is encoded once and the results are concatenated.
"""

import heapq
import json
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from chatlens.llm.arrays import (
    build_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    expand_segments,
    build_list_array,
    flatten_lists,
    slice_by_size,
    slice_by_text_size,
)
from chatlens.llm.byte_level import (
    ENCODE_BATCH_BYTES,
    WordCache,
    concatenate_encodings,
    split_at_byte_pairs,
    build_byte_adjacency_table,
    read_tokenizer,
)

# Pre-tokenization pattern for byte-level BPE. A token never spans two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Fast path: a word of Latin letters is a single match. Other words use the tokenizers library's regex engine,
# because the definition of a letter varies between Unicode versions, and therefore between engines.
_SINGLE_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
# Tokenizer files store these bytes as is and map the rest, in order, to characters starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Fragments up to this size use vectorised merging; longer ones are merged individually with a heap.
_MATRIX_BYTES = 48
_DECODE_BATCH_IDS = 256 * 1024


class Vocabulary(NamedTuple):
    """A BPE vocabulary. ``tokens`` maps ids to bytes; merge ``n`` replaces the ids ``pairs[n]`` with ``merged[n]``."""

    tokens: list[bytes]
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    special: dict[str, int]


def parse_vocabulary(tokenizer_json: str) -> Vocabulary:
    config = json.loads(tokenizer_json)
    vocab = config["model"]["vocab"]
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    ]
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    unprintable_bytes = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(0x100 + n): byte for n, byte in enumerate(unprintable_bytes)
    }

    id_to_bytes = {
        token_id: bytes(map(char_to_byte.get, token))
        for token, token_id in vocab.items()
        if token not in special_tokens
    }
    id_to_bytes |= {
        token_id: token.encode() for token, token_id in special_tokens.items()
    }
    return Vocabulary(
        [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)],
        np.array(
            [
                vocab[character]
                for character in sorted(char_to_byte, key=char_to_byte.get)
            ],
            np.int32,
        ),
        np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        ),
        np.array([vocab[left + right] for left, right in merges], np.int32),
        special_tokens,
    )


class Encoder:
    """BPE encoder for use within a single Spark task."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._merges = pd.Index(vocabulary.pairs)
        self._rank_of = {
            pair: rank for rank, pair in enumerate(vocabulary.pairs.tolist())
        }
        self._pattern = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated")
        special_patterns = sorted(
            map(re.escape, vocabulary.special), key=len, reverse=True
        )
        self._special = re.compile(f"({'|'.join(special_patterns) or '(?!)'})")
        self.forced_cuts = ~build_byte_adjacency_table(vocabulary.tokens)

    def encode_words(self, words: pa.Array) -> pa.Array:
        matches = [
            [word] if _SINGLE_WORD_PATTERN.fullmatch(word) else self._split(word)
            for word in words.to_pylist()
        ]
        fragments, offsets = split_at_byte_pairs(
            pa.array(list(chain.from_iterable(matches)), pa.string()), self.forced_cuts
        )
        dict_encoded = fragments.dictionary_encode()
        word_offsets = offsets[
            sizes_to_offsets([len(word_matches) for word_matches in matches])
        ]
        return concatenate_encodings(
            self._merge(dict_encoded.dictionary), dict_encoded.indices, word_offsets
        )

    def _split(self, word: str) -> list[str]:
        """Pre-tokenize a word with the split pattern, keeping special tokens intact."""
        matches = []
        for i, part in enumerate(self._special.split(word)):
            matches += (
                [part]
                if i % 2
                else [match for match, _ in self._pattern.pre_tokenize_str(part)]
            )
        return matches

    def _merge(self, fragments: pa.Array) -> pa.Array:
        """Return the token ids of each fragment.

        Merged ids overwrite the byte ids in place, which is safe because merging never lengthens a fragment.
        """
        data, offsets = flatten_bytes(fragments)
        ids = self._vocabulary.byte_ids[data]
        sizes = np.diff(offsets)
        for token, token_id in self._vocabulary.special.items():
            if (special_idx := fragments.index(token.encode()).as_py()) >= 0:
                ids[offsets[special_idx]], sizes[special_idx] = token_id, 1
        long_idx = np.flatnonzero(sizes > _MATRIX_BYTES)
        for merged_idx, symbols in self._merge_short(ids, offsets, sizes.copy()):
            (
                ids[offsets[merged_idx, None] + np.arange(symbols.shape[1])],
                sizes[merged_idx],
            ) = (symbols, symbols.shape[1])
        for i in long_idx:
            symbols = self._merge_long(ids[offsets[i] : offsets[i + 1]].tolist())
            ids[offsets[i] :][: len(symbols)], sizes[i] = symbols, len(symbols)
        fragment_idx, positions = expand_segments(sizes)
        return build_list_array(
            ids[offsets[fragment_idx] + positions], sizes_to_offsets(sizes)
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or the maximum uint32 value if the pair has no merge."""
        ranks = self._merges.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        return ranks.astype(np.uint32).reshape(left.shape)

    def _merge_short(
        self, ids: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Merge short fragments in batches, yielding their indices and token ids once fully merged.

        Each step applies one merge to the fragments of n symbols, then batches them with those of n - 1 symbols.
        """
        max_width = min(sizes.max(), _MATRIX_BYTES)
        fragment_idx = np.empty(0, np.int64)
        symbols = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width - 1), np.uint32)
        for width in range(max_width, 1, -1):
            new_idx = np.flatnonzero(sizes == width)
            unmerged = ids[offsets[new_idx, None] + np.arange(width)]
            fragment_idx = np.append(fragment_idx, new_idx)
            symbols = np.vstack([symbols, unmerged])
            ranks = np.vstack([ranks, self._ranks(unmerged[:, :-1], unmerged[:, 1:])])
            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            can_merge = min_ranks < len(self._merges)
            yield fragment_idx[~can_merge], symbols[~can_merge]

            keep_mask = can_merge[:, None] & (np.arange(width) != merge_pos[:, None])
            fragment_idx = fragment_idx[can_merge]
            merge_pos = merge_pos[can_merge]
            rows = np.arange(can_merge.sum())
            symbols = symbols[keep_mask].reshape(len(rows), width - 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(len(rows), width - 2)
            symbols[rows, merge_pos] = self._vocabulary.merged[min_ranks[can_merge]]
            for pair_pos in (merge_pos - 1, merge_pos):
                row = np.flatnonzero((pair_pos >= 0) & (pair_pos < width - 2))
                ranks[row, pair_pos[row]] = self._ranks(
                    symbols[row, pair_pos[row]], symbols[row, pair_pos[row] + 1]
                )
        yield fragment_idx, symbols

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Merge one fragment in O(n log n) time, always choosing the leftmost pair with the lowest rank."""
        end, heap = len(symbols), []
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))

        def get_rank(left: int) -> int | None:
            if left < 0 or next_pos[left] == end or symbols[left] < 0:
                return None
            return self._rank_of.get(symbols[left] << 32 | symbols[next_pos[left]])

        def push_candidate(left: int) -> None:
            if (rank := get_rank(left)) is not None:
                heapq.heappush(heap, rank * end + left)

        for left in range(end):
            push_candidate(left)
        while heap:
            rank, left = divmod(heapq.heappop(heap), end)
            if rank == get_rank(left):
                right = next_pos[left]
                symbols[left], symbols[right] = int(self._vocabulary.merged[rank]), -1
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left])
                push_candidate(left)
        return [symbol for symbol in symbols if symbol >= 0]


def encode_batches(
    batches: Iterator[pa.Array], vocabulary: Vocabulary
) -> Iterator[pa.Array]:
    """Encode batches of texts, yielding token ids one slice at a time."""
    cache = WordCache(Encoder(vocabulary).encode_words, vocabulary.special)
    return (
        cache.encode(texts[row_slice])
        for texts in batches
        for row_slice in slice_by_text_size(texts, ENCODE_BATCH_BYTES)
    )


def decode_lists(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    """Decode each list of token ids to text, using ``tokens`` as the id-to-bytes lookup table."""
    decoded = []
    for row_slice in slice_by_size(
        np.diff(flatten_lists(id_lists)[1]), _DECODE_BATCH_IDS
    ):
        values, offsets = flatten_lists(id_lists[row_slice])
        ids = values.fill_null(-1).to_numpy()
        data, token_offsets = flatten_bytes(
            tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
        )
        texts = build_binary_array(data, token_offsets[offsets]).to_pylist()
        decoded.append(
            pa.array([text.decode(errors="replace") for text in texts], pa.string())
        )
    return pa.concat_arrays(decoded)


class ByteLevelBpe:
    """Column functions backed by a broadcast tokenizer vocabulary. None of them triggers a shuffle."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self._shared = spark.sparkContext.broadcast(
            tuple(parse_vocabulary(read_tokenizer(path)))
        )

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids, returning an empty array for null.

        Special tokens in the text are mapped to their ids, but none are added.
        """
        broadcast_vocab = self._shared

        @F.arrow_udf("array<int>")
        def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return encode_batches(batches, Vocabulary(*broadcast_vocab.value))

        return bpe_encode(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, including special tokens.

        Nulls and unknown ids decode to an empty string, and invalid UTF-8 is replaced with U+FFFD.
        """
        broadcast_vocab = self._shared

        @F.arrow_udf("string")
        def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokens = pa.array(
                Vocabulary(*broadcast_vocab.value).tokens, pa.large_binary()
            )
            return (decode_lists(id_lists, tokens) for id_lists in batches)

        return bpe_decode(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of ``token_ids`` and their ``decoded`` text, using one Python worker instead of two."""
        broadcast_vocab = self._shared

        @F.arrow_udf("struct<token_ids: array<int>, decoded: string>")
        def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = Vocabulary(*broadcast_vocab.value)
            tokens = pa.array(vocabulary.tokens, pa.large_binary())
            for ids in encode_batches(batches, vocabulary):
                yield pa.StructArray.from_arrays(
                    [ids, decode_lists(ids, tokens)], ["token_ids", "decoded"]
                )

        return bpe_round_trip(text)


def encode_documents(documents_df: DataFrame, tokenizer: ByteLevelBpe) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` for every row, including those with null or duplicate ids."""
    encoded_df = documents_df.select(
        "doc_id", tokenizer.encode("text").alias("token_ids")
    )
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("bigint"))
