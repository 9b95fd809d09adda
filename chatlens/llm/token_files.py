"""Read and write a tokenised corpus as ORC files.

``<path>/documents`` has one row per document, sorted by ``doc_id`` across numbered shards. ORC stores the token
IDs with integer run-length encoding and splits each file into stripes that tasks read independently. Each group
of ``index_rows`` rows has min/max statistics and a Bloom filter on ``doc_id``, so predicate pushdown can skip
files, stripes and row groups. ``<path>/shards`` stores each shard's offset in the global token stream. It is
written last, so its presence marks the corpus as complete.
"""

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chatlens.llm.arrays import (
    build_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    build_list_array,
    flatten_lists,
    slice_by_text_size,
)
from chatlens.llm.byte_level import (
    ENCODE_BATCH_BYTES,
    WordCache,
    read_tokenizer,
    build_word_boundary_table,
)
from chatlens.operators.joins import broadcast_if_small

DOCUMENTS_SCHEMA = "doc_id bigint, shard int, shard_offset bigint, n_tokens bigint, token_ids array<int>"
SHARDS_SCHEMA = "shard int, shard_start bigint"
# The tokenizers library is fastest on lines of about this many words.
_LINE_WORDS = 16
_LINES_PER_CALL = 16


@dataclass(frozen=True)
class OrcWriteConfig:
    stripe_bytes: int = 32 * 1024 * 1024
    index_rows: int = 1000
    bloom_error_rate: float = 0.01

    def options(self) -> dict[str, str]:
        return {
            "compression": "zstd",
            "orc.write.format": "0.12",
            "orc.stripe.size": str(self.stripe_bytes),
            "orc.rows.between.memory.checks": str(self.index_rows),
            "orc.create.index": "true",
            "orc.row.index.stride": str(self.index_rows),
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": str(self.bloom_error_rate),
        }


def write_token_files(
    documents: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    orc_config: OrcWriteConfig = OrcWriteConfig(),
) -> None:
    """Encode each text in full with the tokenizers library, append ``end_id``, and write a new corpus to ``path``.

    No rows are dropped: a null or empty text is encoded as just ``end_id``. Null IDs sort first, and rows with
    duplicate IDs are ordered by text hash. The text is shuffled once, before encoding.
    """
    spark = documents.sparkSession
    broadcast_state = spark.sparkContext.broadcast(
        {"tokenizer": read_tokenizer(tokenizer_path)}
    )

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse their copy of a broadcast variable, so a word cache stored in it persists across tasks.
        if "cache" not in broadcast_state.value:
            broadcast_state.value["cache"] = _build_library_encoder(
                broadcast_state.value["tokenizer"]
            )
        cache = broadcast_state.value["cache"]
        tokens_written = 0
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in slice_by_text_size(batch["text"], ENCODE_BATCH_BYTES)
        ):
            ids, offsets = flatten_lists(cache.encode(rows["text"]))
            ids = np.insert(ids.to_numpy(), offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "shard": rows["shard"],
                    "shard_offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": build_list_array(ids, offsets),
                }
            )
            tokens_written += len(ids)

    (
        documents.select(
            F.col("doc_id").cast("bigint"), F.hash("text").alias("version"), "text"
        )
        .repartitionByRange("doc_id", "version")
        .sortWithinPartitions("doc_id", "version")
        .select("doc_id", F.spark_partition_id().alias("shard"), "text")
        .mapInArrow(encode_shard, DOCUMENTS_SCHEMA)
        .write.options(**orc_config.options())
        .orc(f"{path}/documents")
    )
    # The unpartitioned window is safe because its input has only one row per file.
    shard_totals = (
        _read_documents(spark, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("tokens"))
    )
    shard_start = F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")
    shard_totals.select("shard", shard_start.alias("shard_start")).write.orc(
        f"{path}/shards"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a corpus as ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``token_ids``.

    Filters on ``doc_id`` are pushed down to the ORC indexes.
    """
    shards = spark.read.schema(SHARDS_SCHEMA).orc(f"{path}/shards")
    start = (F.col("shard_start") + F.col("shard_offset")).alias("start")
    documents = _read_documents(spark, path).join(broadcast_if_small(shards), "shard")
    return documents.select("doc_id", start, "n_tokens", "token_ids")


def checksum(token_ids: Column | str) -> Column:
    """Compute the CRC-32 of the token IDs, encoded as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("bigint")
    def ids_crc32(id_lists: pa.Array) -> pa.Array:
        values, offsets = flatten_lists(id_lists)
        ids = values.to_numpy().astype("<i4", copy=False)
        return pa.array(
            [zlib.crc32(ids[start:stop]) for start, stop in pairwise(offsets.tolist())],
            pa.int64(),
        )

    return ids_crc32(token_ids)


def _read_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS_SCHEMA).orc(f"{path}/documents")


def _build_library_encoder(tokenizer_json: str) -> WordCache:
    # Each task has one core, so the library's own threads would only add contention.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    special_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    vocabulary = tokenizer.get_vocab()
    boundary_table = build_word_boundary_table(special_tokens)
    token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    for token, token_id in vocabulary.items():
        token_bytes[token_id] = len(
            token.encode() if token in special_tokens else token
        )

    def encode_words(words: pa.Array) -> pa.Array:
        """Concatenate words where a boundary separates them, encode, then split the IDs per word by byte length."""
        data, offsets = flatten_bytes(words)
        inner_offsets = offsets[1:-1]
        is_break = ~boundary_table[data[inner_offsets - 1], data[inner_offsets]] | (
            np.arange(len(inner_offsets)) % _LINE_WORDS == 0
        )
        lines = (
            build_binary_array(data, np.r_[0, inner_offsets[is_break], len(data)])
            .cast(pa.large_string())
            .to_pylist()
        )
        batches = (
            lines[start : start + _LINES_PER_CALL]
            for start in range(0, len(lines), _LINES_PER_CALL)
        )
        encoded = (
            line.ids
            for batch in batches
            for line in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        return build_list_array(
            ids, np.searchsorted(sizes_to_offsets(token_bytes[ids]), offsets)
        )

    return WordCache(encode_words, special_tokens)
