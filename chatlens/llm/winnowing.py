"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.functions.columns import bind_once
from chatlens.llm.arrays import (
    sizes_to_offsets,
    key_change_mask,
    build_list_array,
    rolling_hashes,
    slice_by_text_size,
    window_minima,
)

# Each hash is packed into 64 bits with its position in the block, so a single minimum yields both.
_POSITION_BITS = 16
_BLOCK_SIZE = 1 << _POSITION_BITS


@dataclass(frozen=True)
class Winnowing:
    """Hash each n-gram of ``gram`` characters and keep the rightmost minimum of every ``window`` consecutive hashes.

    Case, spaces and control characters are ignored. After this normalisation, two texts with a common substring
    of ``gram + window - 1`` characters always share a fingerprint, and matches shorter than ``gram`` are ignored.
    """

    gram: int = 20
    window: int = 31

    def __post_init__(self) -> None:
        if not (self.gram > 0 and 0 < self.window <= _BLOCK_SIZE // 2):
            raise ValueError(f"Settings out of range: {self}")

    def fingerprints(self, text: Column | str) -> Column:
        """Return an array of ``hash`` (48 bits) and ``position`` (the n-gram's zero-based code point offset).

        A text with fewer n-grams than one window keeps its minimum hash, and one shorter than ``gram`` is treated
        as a single n-gram. Null, empty and blank texts have no fingerprints. Long texts are hashed in blocks.
        """

        @F.arrow_udf("array<struct<hash: bigint, position: int>>")
        def winnow(texts: pa.Array) -> pa.Array:
            lowercase_texts = (
                value
                for chunk in slice_by_text_size(texts)
                for value in pc.utf8_lower(texts[chunk]).to_pylist()
            )
            hashes, positions = zip(
                *(self.select(value or "") for value in lowercase_texts)
            )
            fields = [
                np.concatenate(hashes),
                np.concatenate(positions).astype(np.int32),
            ]
            sizes = [len(text_hashes) for text_hashes in hashes]
            return build_list_array(
                pa.StructArray.from_arrays(fields, ["hash", "position"]),
                sizes_to_offsets(sizes),
            )

        return winnow(text)

    def gram_hashes(self, characters: np.ndarray) -> np.ndarray:
        return (
            rolling_hashes(characters, min(self.gram, len(characters)))
            >> _POSITION_BITS
        )

    def select(self, lowercase_text: str) -> tuple[np.ndarray, np.ndarray]:
        """Select the fingerprint hashes and positions for one lowercased text."""
        code_points = np.frombuffer(lowercase_text.encode("utf-32-le"), "<u4")
        positions = np.flatnonzero(code_points > ord(" "))
        if not len(positions):
            return positions, positions
        characters = code_points[positions]
        hashes = []
        gram_indices = []
        n_windows = max(1, len(characters) - self.gram - self.window + 2)
        for block_start in range(0, n_windows, _BLOCK_SIZE - self.window + 1):
            block = self.gram_hashes(
                characters[block_start : block_start + _BLOCK_SIZE + self.gram - 1]
            )
            reverse_indices = np.arange(len(block), dtype=np.uint64)[::-1]
            minima = window_minima(
                block << _POSITION_BITS | reverse_indices, min(self.window, len(block))
            )
            minima = minima[key_change_mask(minima)]
            hashes.append((minima >> _POSITION_BITS).view(np.int64))
            gram_indices.append(
                block_start
                + len(block)
                - 1
                - (minima & (_BLOCK_SIZE - 1)).view(np.int64)
            )
        hashes = np.concatenate(hashes)
        gram_indices = np.concatenate(gram_indices)
        is_first_occurrence = key_change_mask(gram_indices)
        return hashes[is_first_occurrence], positions[gram_indices[is_first_occurrence]]


def fingerprint_documents(
    documents: DataFrame, winnowing: Winnowing = Winnowing()
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprints`` for every row, including null or duplicate IDs, without a shuffle."""
    return documents.select(
        "doc_id", winnowing.fingerprints("text").alias("fingerprints")
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of the hashes in two fingerprint arrays, or 1 if both are empty."""
    intersection = F.array_intersect(left.hash, right.hash)
    union = F.array_union(left.hash, right.hash)
    return F.coalesce(F.try_divide(F.size(intersection), F.size(union)), F.lit(1.0))


def matches(left: Column, right: Column) -> Column:
    """Return each shared ``hash`` with its first occurrence in each text, as ``position`` and ``other_position``."""

    def find_position(fingerprints: Column, hash_value: Column) -> Column:
        return F.element_at(
            fingerprints, F.array_position(fingerprints.hash, hash_value).cast("int")
        ).position

    def locate_matches(pair: Column) -> Column:
        return F.transform(
            F.array_intersect(pair[0].hash, pair[1].hash),
            lambda hash_value: F.struct(
                hash_value.alias("hash"),
                find_position(pair[0], hash_value).alias("position"),
                find_position(pair[1], hash_value).alias("other_position"),
            ),
        )

    return bind_once(F.array(left, right), locate_matches)


def digest(fingerprints: Column) -> Column:
    """Return the SHA-256 of the hash sequence, which is identical for texts that differ only in case and spacing."""
    return F.sha2(F.array_join(fingerprints.hash.cast("array<string>"), ","), 256)
