"""Hashed byte n-grams as dense feature vectors."""

import numpy as np
import pyarrow as pa

from chatlens.llm.arrays import flatten_bytes

# Knuth's multiplier for hashing 32-bit integers.
_HASH_MULTIPLIER = 0x9E3779B1
_BLOCK_BYTES = 1024 * 1024


def compute_gram_profiles(texts: pa.Array, max_n: int, hash_bits: int) -> np.ndarray:
    """Return one feature vector per text by hashing its n-grams of 1 to ``max_n`` bytes into 2^hash_bits buckets.

    Each value is the square root of a bucket's relative frequency. Rows therefore have unit L2 norm, which makes
    short and long texts comparable. An empty text produces a zero vector.
    """
    data, offsets = flatten_bytes(texts)
    counts = np.zeros((len(texts) << hash_bits) + 1, np.float32)
    for block_start in range(0, len(data), _BLOCK_BYTES):
        block = np.append(
            data[block_start : block_start + _BLOCK_BYTES + max_n - 1],
            np.zeros(max_n - 1, np.uint8),
        )
        block_size = min(_BLOCK_BYTES, len(data) - block_start)
        row_offsets = np.repeat(
            np.arange(len(texts)) << hash_bits,
            np.diff(np.clip(offsets - block_start, 0, block_size)),
        )
        hashes = np.zeros(block_size, np.uint32)
        for shift in range(max_n):
            hashes = (hashes + block[shift : shift + block_size] + 1) * np.uint32(
                _HASH_MULTIPLIER
            )
            bucket_idx = row_offsets + (hashes >> (32 - hash_bits))
            cross_boundary_pos = (
                offsets[:, None] - block_start - 1 - np.arange(shift)
            ).ravel()
            bucket_idx[
                cross_boundary_pos[
                    (cross_boundary_pos >= 0) & (cross_boundary_pos < block_size)
                ]
            ] = (len(counts) - 1)
            counts += np.bincount(bucket_idx, minlength=len(counts))
    counts = counts[:-1].reshape(len(texts), 1 << hash_bits)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
