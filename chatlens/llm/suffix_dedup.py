"""Exact substring deduplication using suffix arrays.

A *window* is a substring of ``min_bytes`` bytes, and its *anchor* is its minimizer: the minimum hash of its q-grams.
Identical windows have the same anchor, so the corpus's suffixes can be partitioned by anchor and sorted independently.
Adjacent windows usually share an anchor and are processed together as one *segment* of text.

1. List all segments, without their text. Most anchors occur only once, so their segments contain no duplicates.
2. Count and deduplicate identical segments, so thousands of copies cost no more than two.
3. Where distinct segments share an anchor, fetch their bytes and sort their suffixes by bucket-pointer
   refinement. Windows that end up in the same bucket are duplicates.
4. Split any anchor with too much text for one sort by applying the same steps recursively to its segments
   with longer q-grams, up to the length of a full window.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm import spans
from chatlens.llm.arrays import (
    flatten_bytes,
    key_change_mask,
    expand_segments,
    rolling_hashes,
    find_merged_interval_starts,
    rebatch_by_group,
    window_minima,
)
from chatlens.llm.suffix_array import sort_suffixes
from chatlens.operators.ordering import get_shuffle_partitions
from chatlens.workspace import Scratch, store

MIN_BYTES = 400
# Maximum bytes of text per anchor in a single suffix sort.
BUCKET_BYTES = 1024 * 1024
_SCAN_WINDOWS = 64 * 1024
# Splitting an oversized anchor bucket divides the number of q-grams per window by this factor.
_SPLIT_FACTOR = 8


def remove_repeats(
    documents: DataFrame, min_bytes: int = MIN_BYTES, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once in the corpus.

    Matches never cross document boundaries, but may occur within one document and may overlap. All occurrences
    are removed, including the first. Returns one row per input row: ``doc_id``, ``n_bytes``, ``spans`` (the maximal
    removed ranges) and ``kept`` (the remaining bytes, as binary because a span may split a multi-byte character).

    Null and empty texts produce no bytes. Every row counts as an occurrence of its text, so duplicate rows match
    each other, and rows with null or duplicate ids are treated like any other. Texts of any length are scanned in
    blocks. ``bucket_bytes`` bounds memory use and doesn't affect the result.
    """
    if not (0 < min_bytes <= BUCKET_BYTES // 4 and 0 < bucket_bytes <= BUCKET_BYTES):
        raise ValueError(
            f"min_bytes must be 1 to {BUCKET_BYTES // 4}, and bucket_bytes 1 to {BUCKET_BYTES}."
        )
    texts = spans.select_contents(documents)
    with Scratch(documents.sparkSession, "suffix-dedup") as scratch:
        repeats = _find_repeated_spans(
            texts, min_bytes, max(1, min_bytes * 3 // 4), bucket_bytes, scratch
        )
        merged_df = store(spans.merge_spans(repeats))
    return spans.attach_spans(texts, merged_df).select(
        "doc.doc_id",
        F.length("content").cast("bigint").alias("n_bytes"),
        "spans",
        spans.remove_spans(F.col("content"), F.col("spans")).alias("kept"),
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, grams: int, bucket_bytes: int, scratch: Scratch
) -> DataFrame:
    """Return spans covering exactly the repeated windows of ``texts``, using ``grams`` q-grams per window."""
    doc_type = texts.schema["doc"].dataType.simpleString()
    segments = scratch.store(
        texts.mapInArrow(
            partial(_generate_segments, length=length, grams=grams),
            f"doc {doc_type}, begin bigint, end bigint, anchor bigint, digest bigint, recurs boolean",
        )
    )
    may_repeat = ((F.count("*") > 1) | F.bool_or("recurs")).alias("may_repeat")
    candidate_anchors = scratch.store(
        segments.groupBy("anchor").agg(may_repeat).filter("may_repeat")
    )
    segments = scratch.store(segments.join(candidate_anchors, "anchor", "semi"))

    distinct_segments = scratch.store(
        segments.groupBy("anchor", "digest", "recurs")
        .agg(
            F.count("*").alias("copies"),
            F.min(F.struct("doc", "begin", "end")).alias("first"),
        )
        .select("anchor", "digest", "recurs", "copies", "first.*")
    )
    segment_size = F.col("end") - F.col("begin")
    segment_key = F.struct("anchor", "digest")
    is_oversized = ((F.sum(segment_size) > bucket_bytes) & F.lit(grams > 1)).alias(
        "crowded"
    )
    buckets = scratch.store(
        distinct_segments.groupBy("anchor")
        .agg(may_repeat, is_oversized)
        .filter("may_repeat")
    )
    candidate_segments = distinct_segments.join(buckets, "anchor").select(
        "doc", "begin", "end", segment_key.alias("name"), "crowded"
    )
    excerpts = spans.with_excerpts(scratch.store(candidate_segments), texts)
    segment_texts = scratch.store(
        excerpts.select("name", "excerpt", "crowded").toDF("doc", "content", "crowded")
    )

    repeats = distinct_segments.filter("copies > 1").select(
        segment_key, F.lit(0), segment_size
    )
    repeats = repeats.union(
        _find_repeats_by_suffix_sort(segment_texts.filter("NOT crowded"), length)
    )
    oversized_bucket_texts = segment_texts.filter("crowded").drop("crowded")
    if not oversized_bucket_texts.isEmpty():
        repeats = repeats.union(
            _find_repeated_spans(
                oversized_bucket_texts,
                length,
                max(1, grams // _SPLIT_FACTOR),
                bucket_bytes,
                scratch,
            )
        )
    return (
        segments.withColumn("name", segment_key)
        .join(repeats.toDF("name", "since", "until"), "name")
        .select(
            "doc",
            (F.col("begin") + F.col("since")).alias("begin"),
            (F.col("begin") + F.col("until")).alias("end"),
        )
    )


def _generate_segments(
    batches: Iterator[pa.RecordBatch], length: int, grams: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = flatten_bytes(batch["content"])
        content = memoryview(data)
        split_points = np.sort(np.concatenate([offsets, offsets - length + 1]))
        for block_start in range(0, len(data) - length + 1, _SCAN_WINDOWS):
            block = data[block_start : block_start + _SCAN_WINDOWS + length - 1]
            block_split_points = split_points[
                slice(
                    *np.searchsorted(
                        split_points,
                        [block_start, block_start + len(block) - length + 1],
                    )
                )
            ]
            starts, window_counts, anchors, anchor_recurs = _segment_block(
                block, block_split_points - block_start, length, grams
            )
            begins, ends = (
                block_start + starts,
                block_start + starts + window_counts + length - 1,
            )
            doc_idx = np.searchsorted(offsets, begins, "right") - 1
            is_within_doc = ends <= offsets[doc_idx + 1]
            doc_idx, begins, ends = (
                doc_idx[is_within_doc],
                begins[is_within_doc],
                ends[is_within_doc],
            )
            digests = [
                xxhash.xxh3_64_intdigest(content[begin:end])
                for begin, end in zip(begins.tolist(), ends.tolist())
            ]
            yield pa.record_batch(
                {
                    "doc": batch["doc"].take(doc_idx),
                    "begin": begins - offsets[doc_idx],
                    "end": ends - offsets[doc_idx],
                    "anchor": anchors[is_within_doc].view(np.int64),
                    "digest": np.array(digests, np.uint64).view(np.int64),
                    "recurs": anchor_recurs[is_within_doc],
                }
            )


def _segment_block(
    block: np.ndarray, split_points: np.ndarray, length: int, grams: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's start offset, window count and anchor, and whether the anchor recurs within it.

    A segment can only contain duplicate windows if the anchor q-gram leaves the window and an equal one replaces it.
    The anchor never changes in periodic text, so segments are also capped at ``grams`` windows.
    """
    hashes = rolling_hashes(block, length - grams + 1)
    anchors = window_minima(hashes, grams)
    is_segment_start = key_change_mask(anchors)
    is_segment_start[split_points] = True
    run_starts = np.flatnonzero(is_segment_start)
    run_idx, chunk_idx = expand_segments(
        -(-np.diff(run_starts, append=len(anchors)) // grams)
    )
    starts = run_starts[run_idx] + chunk_idx * grams
    is_segment_start[starts] = True
    recurrence_positions = np.flatnonzero(
        (hashes[: len(anchors) - 1] == anchors[:-1]) & ~is_segment_start[1:]
    )
    anchor_recurs = np.zeros(len(starts), bool)
    anchor_recurs[np.searchsorted(starts, recurrence_positions, "right") - 1] = True
    return starts, np.diff(starts, append=len(anchors)), anchors[starts], anchor_recurs


def _find_repeats_by_suffix_sort(segments: DataFrame, length: int) -> DataFrame:
    """Return the spans of each segment covered by windows that occur more than once among the segments."""

    def sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "anchor", "content"):
            data, offsets = flatten_bytes(batch["content"])
            _, pointers = sort_suffixes(data, length)
            segment_idx, begins = expand_segments(np.diff(offsets) - length + 1)
            buckets = pointers[offsets[segment_idx] + begins]
            is_duplicate = np.bincount(buckets)[buckets] > 1
            segment_idx = segment_idx[is_duplicate]
            begins = begins[is_duplicate]
            interval_starts = find_merged_interval_starts(
                begins, begins + length, segment_idx
            )
            ends = np.maximum.reduceat(begins, interval_starts) + length
            yield pa.record_batch(
                {
                    "doc": batch["doc"].take(segment_idx[interval_starts]),
                    "begin": begins[interval_starts],
                    "end": ends,
                }
            )

    return (
        segments.select("doc.anchor", "doc", "content")
        .repartition(get_shuffle_partitions(segments.sparkSession), "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            sort_buckets,
            "doc struct<anchor: bigint, digest: bigint>, begin bigint, end bigint",
        )
    )
