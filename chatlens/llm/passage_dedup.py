"""Near-duplicate passage removal using MinHash over compact windows.

A token is a word shingle, and a passage is any ``min_words`` consecutive words. "Earlier" means in a document
with a smaller id, or at a smaller offset in the same document.

1. Generate each document's compact windows under a few hash functions. Most min-hashes occur only once.
2. Pair each remaining window with the earliest window that has the same min-hash, so even a passage shared by
   a third of the corpus produces only one pair per occurrence.
3. Interval-join these pairs across hash functions to find candidate passages with enough matching min-hashes.
4. Fetch both passages and verify each candidate by exact Jaccard similarity.
5. The earliest window may be a short quotation or an older revision that masks the real source. As a fallback,
   join windows not yet fully removed with all distinct earlier windows of the same min-hash, in bounded blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.llm import spans
from chatlens.llm.arrays import (
    SLICE_BYTES,
    sizes_to_offsets,
    expand_segments,
    configure_malloc,
    build_list_array,
    flatten_lists,
    mix64,
    slice_by_size,
    rehash,
    rolling_hashes,
    slice_by_text_size,
    find_merged_interval_starts,
    rebatch_by_group,
)
from chatlens.llm.compact_windows import (
    CompactWindows,
    find_colliding_windows,
    compact_windows,
    compare_passages,
    overlay_intervals,
)
from chatlens.llm.spans import DOC_TYPE
from chatlens.llm.window_matches import WindowBlocks, WindowJoin
from chatlens.llm.words import SHINGLE_WORDS, split_words
from chatlens.operators.joins import broadcast_if_small
from chatlens.operators.ordering import get_shuffle_partitions
from chatlens.workspace import Scratch, store

_WINDOW_POSITION_FIELDS = ("centre", "first", "last", "begin", "end")
# The word range [first, stop) corresponds to the byte range [begin, end).
_REPEAT_SCHEMA = "first bigint, stop bigint, begin bigint, end bigint, source_id bigint, similarity double"
# Number of windows per batch in the interval join.
_JOIN_BATCH_WINDOWS = 64 * 1024
# Long matches are verified in chunks of about this many words.
_EXCERPT_WORDS = 512


@dataclass(frozen=True)
class PassageDedupConfig:
    """Settings for passage deduplication.

    Two passages are a candidate pair if at least ``votes`` of their ``functions`` min-hashes match, which always
    holds for identical passages. With the defaults, recall is 97% for a single pair at the threshold, and a longer
    match contains many such pairs. Each task joins about ``block_windows`` windows per side at a time.
    """

    min_words: int = 50
    shingle_words: int = SHINGLE_WORDS
    threshold: float = 0.8
    functions: int = 4
    votes: int = 2
    block_windows: int = 4096

    def __post_init__(self) -> None:
        counts_valid = (
            0 < self.shingle_words <= self.min_words
            and 0 < self.votes <= self.functions
        )
        if not (counts_valid and 0 < self.threshold <= 1 and self.block_windows > 0):
            raise ValueError(f"Settings out of range: {self}")

    @property
    def width(self) -> int:
        """The number of tokens in a passage."""
        return self.min_words - self.shingle_words + 1


def find_repeated_passages(
    documents: DataFrame, config: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, the ``passages`` that duplicate earlier text, and the ``text`` without them.

    Passages are merged, trimmed to the matching words, and at least ``min_words`` long. Each has ``begin`` and
    ``end`` as UTF-8 byte offsets, plus the earliest ``source_id`` and highest ``similarity`` found. The first
    occurrence is kept, and no input passage remains intact in two non-overlapping locations.

    Words are split on whitespace and are case-sensitive. Null and short texts are returned unchanged.
    Duplicate rows count as one document and get the same result; rows that share only an id are distinct documents.
    Rows with a null id cannot be ordered, so they are neither modified nor used as a source.
    """
    annotated_df = spans.attach_spans(
        documents.select(spans.doc_key().alias("doc"), "text"),
        _find_repeats(documents, config),
    )
    deduped_text = spans.remove_spans(
        F.col("text").cast("binary"), F.col("spans")
    ).cast("string")
    text = F.when(F.size("spans") > 0, deduped_text).otherwise(F.col("text"))
    return annotated_df.select(
        "doc.doc_id", F.col("spans").alias("passages"), text.alias("text")
    )


def remove_repeated_passages(
    documents: DataFrame, config: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Deduplicate ``text`` as in ``find_repeated_passages``, preserving all input columns.

    Rows are dropped if the removal leaves no words. ``n_chars``, if present, is updated to the new text length.
    """
    keyed_df = documents.select(
        spans.doc_key().alias("doc"), F.struct("*").alias("row")
    )
    keyed_df = spans.attach_spans(keyed_df, _find_repeats(documents, config))
    keyed_df = keyed_df.withColumn(
        "kept",
        spans.remove_spans(F.col("row.text").cast("binary"), F.col("spans")).cast(
            "string"
        ),
    )
    updated_row = F.col("row").withField("text", F.col("kept"))
    if "n_chars" in documents.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("kept").cast(documents.schema["n_chars"].dataType)
        )
    is_unchanged = F.size("spans") == 0
    keyed_df = keyed_df.filter(
        is_unchanged | F.col("kept").rlike(r"[^\x00-\x20\p{IsWhite_Space}]")
    )
    return keyed_df.select(
        F.when(is_unchanged, F.col("row")).otherwise(updated_row).alias("row")
    ).select("row.*")


def _find_repeats(documents: DataFrame, config: PassageDedupConfig) -> DataFrame:
    texts = spans.select_contents(documents.filter(F.col("doc_id").isNotNull()))
    with Scratch(documents.sparkSession, "passage-dedup") as scratch:
        with Scratch(documents.sparkSession, "compact-windows") as window_scratch:
            windows = window_scratch.store(_generate_windows(texts, config))
            counts = (
                windows.groupBy("min_hash")
                .agg(F.sum("nodes").alias("occurrences"))
                .filter("occurrences > 1")
            )
            colliding_windows = scratch.store(
                windows.drop("nodes").join(window_scratch.store(counts), "min_hash")
            )
        earliest_windows = scratch.store(
            colliding_windows.groupBy("min_hash").agg(
                F.min(F.struct("doc", *_WINDOW_POSITION_FIELDS)).alias("origin")
            )
        )
        candidates = scratch.store(
            _join_intervals(
                colliding_windows.join(earliest_windows, "min_hash"), config
            )
        )
        verified_matches = scratch.store(
            _verify_candidates(
                candidates.filter("source IS NOT NULL"), texts, config, scratch
            )
        )
        unresolved_windows = _find_unresolved_windows(
            candidates.filter("source IS NULL"),
            verified_matches,
            texts,
            config,
            scratch,
        )
        fallback_matches = scratch.store(
            _compare_blocks(
                _assign_block_pairs(unresolved_windows, config, scratch), config
            )
        )
        return store(
            _merge_repeats(
                verified_matches.select("doc", F.inline("repeats")).unionByName(
                    fallback_matches
                ),
                config,
            )
        )


def _merge_repeats(repeats: DataFrame, config: PassageDedupConfig) -> DataFrame:
    """Merge each document's repeats and return the byte ``spans`` of those with at least ``min_words`` words."""
    word_ranges = repeats.withColumnsRenamed(
        {"begin": "first_byte", "end": "stop_byte"}
    )
    merged_df = spans.merge_spans(
        word_ranges.withColumnsRenamed({"first": "begin", "stop": "end"}),
        span=F.struct(
            F.min("first_byte").alias("begin"),
            F.max("stop_byte").alias("end"),
            F.min("source_id").alias("source_id"),
            F.max("similarity").alias("similarity"),
        ),
    )
    long_spans = F.filter(
        "spans", lambda span: span.end - span.begin >= config.min_words
    )
    return merged_df.select("doc", long_spans["span"].alias("spans")).filter(
        F.size("spans") > 0
    )


def _generate_windows(texts: DataFrame, config: PassageDedupConfig) -> DataFrame:
    """Return one row per compact window, with the byte range ``[begin, end)`` covered by its passages."""

    def generate_window_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        configure_malloc()
        for chunk in (
            batch[part]
            for batch in batches
            for part in slice_by_text_size(batch["content"], 4 * SLICE_BYTES)
        ):
            words = split_words(chunk["content"])
            tokens = rolling_hashes(words.hashes, config.shingle_words)
            token_starts, token_ends = (
                words.bounds[:-1],
                words.bounds[1:] - config.shingle_words + 1,
            )
            for hash_idx in range(config.functions):
                hashes = rehash(tokens, hash_idx)
                windows, nodes = compact_windows(
                    hashes, token_starts, token_ends, config.width
                )
                doc_idx = np.searchsorted(words.bounds, windows.centre, "right") - 1
                int_columns = {
                    "function": np.full(len(doc_idx), hash_idx),
                    "nodes": nodes,
                    **{
                        name: values - token_starts[doc_idx]
                        for name, values in windows._asdict().items()
                    },
                    "begin": words.begins[windows.first],
                    "end": words.ends[windows.last + config.min_words - 1],
                }
                key_columns = {
                    "doc": chunk["doc"].take(doc_idx),
                    "min_hash": hashes[windows.centre].view(np.int64),
                }
                yield pa.record_batch(
                    key_columns
                    | {
                        name: values.astype(np.int32)
                        for name, values in int_columns.items()
                    }
                )

    int_schema = ", ".join(
        f"`{name}` int" for name in ("function", "nodes", *_WINDOW_POSITION_FIELDS)
    )
    return texts.mapInArrow(
        generate_window_batches, f"doc {DOC_TYPE}, min_hash bigint, {int_schema}"
    )


def _get_int_field(structs: pa.Array, *path: str) -> np.ndarray:
    return pc.struct_field(structs, list(path)).fill_null(0).to_numpy().astype(np.int64)


def _hash_doc_keys(docs: pa.Array) -> np.ndarray:
    return mix64(_get_int_field(docs, "doc_id").view(np.uint64)).view(
        np.int64
    ) ^ _get_int_field(docs, "version")


def _join_intervals(pairs: DataFrame, config: PassageDedupConfig) -> DataFrame:
    """Return candidate matches, each covering passages ``first`` through ``last`` of a document.

    A candidate references the byte range ``[begin, end)`` of a ``source``, where the match starts after ``skip`` words.
    Rows with a null source are the document's own windows, as selected by ``_filter_eligible_windows``.
    """

    def join_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        configure_malloc()
        for batch in batches:
            for part in slice_by_size(
                batch["windows"].value_lengths().to_numpy(), _JOIN_BATCH_WINDOWS
            ):
                windows, offsets = flatten_lists(batch["windows"][part])
                doc_idx = expand_segments(np.diff(offsets))[0]
                docs = batch["doc"][part].take(doc_idx)
                first, last = (
                    doc_idx << 32 | _get_int_field(windows, name)
                    for name in ("first", "last")
                )
                covering_windows = overlay_intervals(
                    first, last, _get_int_field(windows, "function"), config.functions
                )
                candidates = _find_candidates(
                    docs, doc_idx, windows, covering_windows, config
                )
                tables = map(
                    pa.table,
                    (
                        candidates,
                        _filter_eligible_windows(
                            docs, windows, covering_windows, config
                        ),
                    ),
                )
                yield from pa.concat_tables(
                    tables, promote_options="default"
                ).to_batches()

    window = F.struct(
        "function", "min_hash", *_WINDOW_POSITION_FIELDS, "occurrences", "origin"
    )
    windows_by_doc = pairs.groupBy("doc").agg(F.collect_list(window).alias("windows"))
    schema = f"doc {DOC_TYPE}, first bigint, last bigint, source {DOC_TYPE}, begin bigint, end bigint, skip bigint"
    return windows_by_doc.mapInArrow(
        join_intervals, f"{schema}, min_hash bigint, asks boolean"
    )


def _find_candidates(
    docs: pa.Array,
    doc_idx: np.ndarray,
    windows: pa.Array,
    covering_windows: np.ndarray,
    config: PassageDedupConfig,
) -> pa.RecordBatch:
    """Chain colliding windows with the same source and relative offset into candidate matches."""
    query_windows = CompactWindows(
        *(_get_int_field(windows, name) for name in CompactWindows._fields)
    )
    source_windows = CompactWindows(
        *(_get_int_field(windows, "origin", name) for name in CompactWindows._fields)
    )
    source_docs = pc.struct_field(windows, ["origin", "doc"])
    source_keys = _hash_doc_keys(source_docs)
    doc_keys = _hash_doc_keys(docs)
    shift = source_windows.centre - query_windows.centre
    colliding_idx = find_colliding_windows(
        covering_windows,
        (source_keys != doc_keys) | (shift <= -config.min_words),
        source_keys,
        source_windows,
        config.votes,
    )

    group_keys = [
        key[colliding_idx]
        for key in (
            source_windows.centre // _EXCERPT_WORDS,
            shift,
            source_keys,
            doc_idx,
        )
    ]
    order = np.lexsort([query_windows.first[colliding_idx], *group_keys])
    colliding_idx = colliding_idx[order]
    chain_starts = find_merged_interval_starts(
        query_windows.first[colliding_idx],
        query_windows.last[colliding_idx] + config.width,
        *(key[order] for key in group_keys),
    )
    first_window_idx = colliding_idx[chain_starts]

    def min_per_chain(values: np.ndarray) -> np.ndarray:
        return np.minimum.reduceat(values[colliding_idx], chain_starts)

    def max_per_chain(values: np.ndarray) -> np.ndarray:
        return np.maximum.reduceat(values[colliding_idx], chain_starts)

    first = np.maximum(
        min_per_chain(query_windows.first), min_per_chain(source_windows.first - shift)
    )
    last = np.minimum(
        max_per_chain(query_windows.last), max_per_chain(source_windows.last - shift)
    )
    candidates = {
        "doc": docs.take(first_window_idx),
        "first": first,
        "last": last,
        "source": source_docs.take(first_window_idx),
        "begin": min_per_chain(_get_int_field(windows, "origin", "begin")),
        "end": max_per_chain(_get_int_field(windows, "origin", "end")),
        "skip": first - min_per_chain(source_windows.first - shift),
    }
    return pa.record_batch(candidates).filter(pa.array(first <= last))


def _filter_eligible_windows(
    docs: pa.Array,
    windows: pa.Array,
    covering_windows: np.ndarray,
    config: PassageDedupConfig,
) -> pa.RecordBatch:
    """Return the windows of passages with enough shared min-hashes to be candidates.

    ``asks`` flags the query windows, which are used to look up sources. A source shares at least ``votes`` of a
    passage's min-hashes, so the lookup can skip the ``votes - 1`` most frequent ones.
    """
    is_covered = covering_windows >= 0
    eligible_idx = np.unique(
        covering_windows[is_covered & (is_covered.sum(axis=0) >= config.votes)]
    )
    is_cross_doc = _hash_doc_keys(
        pc.struct_field(windows, ["origin", "doc"])
    ) != _hash_doc_keys(docs)
    has_earlier_source = is_cross_doc | (
        _get_int_field(windows, "origin", "first")
        <= _get_int_field(windows, "last") - config.min_words
    )
    occurrences = np.where(
        is_covered & has_earlier_source[covering_windows],
        _get_int_field(windows, "occurrences")[covering_windows],
        0,
    )
    rarest_hash_idx = np.argsort(-occurrences, axis=0, kind="stable")[
        config.votes - 1 :
    ]
    query_idx = np.take_along_axis(
        np.where(occurrences > 0, covering_windows, -1), rarest_hash_idx, axis=0
    )
    fields = {
        name: _get_int_field(windows, name)[eligible_idx]
        for name in ("first", "last", "begin", "end", "min_hash")
    }
    return pa.record_batch(
        {
            "doc": docs.take(eligible_idx),
            **fields,
            "asks": np.isin(eligible_idx, query_idx),
        }
    )


def _verify_candidates(
    candidates: DataFrame,
    texts: DataFrame,
    config: PassageDedupConfig,
    scratch: Scratch,
) -> DataFrame:
    """Verify candidates by exact Jaccard similarity and return each document's merged matches as ``repeats``."""
    source_spans = candidates.select(
        F.col("source").alias("doc"), "begin", "end"
    ).distinct()
    excerpts = scratch.store(
        spans.with_excerpts(source_spans, texts)
    ).withColumnRenamed("doc", "source")
    candidates_with_excerpts = candidates.join(excerpts, ["source", "begin", "end"])
    candidate = F.struct(
        "first", "last", "skip", F.col("source.doc_id").alias("source_id"), "excerpt"
    )
    candidates_by_doc = candidates_with_excerpts.groupBy("doc").agg(
        F.collect_list(candidate).alias("claims")
    )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        configure_malloc()
        for batch in batches:
            for part in slice_by_text_size(batch["content"]):
                yield _verify_candidate_batch(batch[part], config)

    return candidates_by_doc.join(
        spans.select_referenced_contents(candidates, texts), "doc"
    ).mapInArrow(
        verify_batches, f"doc {DOC_TYPE}, repeats array<struct<{_REPEAT_SCHEMA}>>"
    )


def _verify_candidate_batch(
    batch: pa.RecordBatch, config: PassageDedupConfig
) -> pa.RecordBatch:
    candidates, offsets = flatten_lists(batch["claims"])
    query_words = split_words(batch["content"])
    source_words = split_words(candidates.field("excerpt"))
    query_tokens, source_tokens = (
        rolling_hashes(words.hashes, config.shingle_words)
        for words in (query_words, source_words)
    )
    candidate_idx, passage_offset = expand_segments(
        _get_int_field(candidates, "last") - _get_int_field(candidates, "first") + 1
    )
    doc_idx = expand_segments(np.diff(offsets))[0][candidate_idx]
    query_start = (
        query_words.bounds[doc_idx]
        + _get_int_field(candidates, "first")[candidate_idx]
        + passage_offset
    )
    source_start = (source_words.bounds[:-1] + _get_int_field(candidates, "skip"))[
        candidate_idx
    ] + passage_offset

    similarity, left_trim, right_trim = compare_passages(
        query_tokens,
        query_start,
        source_tokens,
        source_start,
        config.width,
        config.threshold,
    )
    first, stop = query_start + left_trim, query_start + config.min_words - right_trim
    source_ids = _get_int_field(candidates, "source_id")[candidate_idx]
    order = np.argsort(first)
    order = order[similarity[order] >= config.threshold]
    interval_starts = find_merged_interval_starts(
        first[order], stop[order], doc_idx[order]
    )
    first = first[order][interval_starts]
    source_ids = np.minimum.reduceat(source_ids[order], interval_starts)
    stop, similarity = (
        np.maximum.reduceat(values[order], interval_starts)
        for values in (stop, similarity)
    )

    doc_starts = query_words.bounds[doc_idx[order][interval_starts]]
    repeats = {
        "first": first - doc_starts,
        "stop": stop - doc_starts,
        "begin": query_words.begins[first],
        "end": query_words.ends[stop - 1],
        "source_id": source_ids,
        "similarity": similarity,
    }
    repeats_by_doc = build_list_array(
        pa.record_batch(repeats).to_struct_array(),
        np.searchsorted(first, query_words.bounds),
    )
    return pa.record_batch({"doc": batch["doc"], "repeats": repeats_by_doc})


def _find_unresolved_windows(
    eligible_windows: DataFrame,
    verified_matches: DataFrame,
    texts: DataFrame,
    config: PassageDedupConfig,
    scratch: Scratch,
) -> DataFrame:
    """Fetch excerpts for query windows with unmatched (``uncut``) words and earlier windows of the same min-hash."""
    stop = F.col("last") + config.min_words
    leading_repeats = F.filter("repeats", lambda repeat: repeat.first <= F.col("first"))
    trailing_repeats = F.filter("repeats", lambda repeat: repeat.stop >= stop)
    unmatched_range = F.struct(
        F.greatest(F.array_max(leading_repeats["stop"]), "first").alias("first"),
        F.least(F.array_min(trailing_repeats["first"]), stop).alias("stop"),
    )
    fields = ("doc", "min_hash", "first", "begin", "end")
    # Within a document, a query window sorts after exactly those windows that start early enough to be its source.
    sort_position = (F.col("last") - config.min_words).alias("turn")
    query_windows = eligible_windows.filter("asks").join(
        broadcast_if_small(verified_matches), "doc", "left"
    )
    query_windows = scratch.store(
        query_windows.filter(unmatched_range["first"] < stop).select(
            *fields, "asks", sort_position, unmatched_range.alias("uncut")
        )
    )
    latest_queries = scratch.store(
        query_windows.groupBy("min_hash").agg(
            F.max(F.struct("doc", "turn")).alias("latest")
        )
    )
    source_windows = eligible_windows.select(
        *fields, F.lit(False).alias("asks"), F.col("first").alias("turn")
    )
    source_windows = source_windows.join(
        broadcast_if_small(latest_queries), "min_hash"
    ).filter(F.struct("doc", "turn") <= F.col("latest"))
    windows = query_windows.unionByName(
        scratch.store(source_windows.drop("latest")), allowMissingColumns=True
    )
    return scratch.store(spans.with_excerpts(windows, texts))


def _assign_block_pairs(
    windows: DataFrame, config: PassageDedupConfig, scratch: Scratch
) -> DataFrame:
    """Pair every query block with every source block of a min-hash, keeping only the earliest of identical sources."""
    earliest = F.min(F.struct("doc", "turn", "first", "begin", "end")).alias("earliest")
    source_windows = (
        windows.filter("NOT asks").groupBy("min_hash", "asks", "excerpt").agg(earliest)
    )
    source_windows = scratch.store(
        source_windows.select("min_hash", "asks", "excerpt", "earliest.*")
    )
    combined_windows = windows.filter("asks").unionByName(
        source_windows, allowMissingColumns=True
    )

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.count_if(condition) / config.block_windows)

    def salt_or_replicate(count_col: str, is_salted: Column) -> Column:
        num_blocks = F.coalesce(count_col, F.lit(1))
        salt = F.array(F.pmod(F.xxhash64("doc", "first"), num_blocks))
        return F.explode(
            F.when(is_salted, salt).otherwise(F.sequence(F.lit(0), num_blocks - 1))
        )

    is_query = F.col("asks")
    block_counts = combined_windows.groupBy("min_hash").agg(
        count_blocks(is_query).alias("rows"), count_blocks(~is_query).alias("columns")
    )
    block_counts = scratch.store(block_counts.filter("rows > 1 OR columns > 1"))
    block_assignments = combined_windows.join(
        broadcast_if_small(block_counts), "min_hash", "left"
    )
    block_assignments = block_assignments.withColumn(
        "row", salt_or_replicate("rows", is_query)
    ).withColumn("column", salt_or_replicate("columns", ~is_query))
    block_id = F.xxhash64("min_hash", "row", "column").alias("block")
    return block_assignments.select(
        block_id, "asks", "doc", "turn", "first", "begin", "uncut", "excerpt"
    )


def _compare_blocks(
    block_assignments: DataFrame, config: PassageDedupConfig
) -> DataFrame:
    """Match query windows against source windows within each block and return the repeats found."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        configure_malloc()
        for batch in rebatch_by_group(batches, "block", "excerpt"):
            words = split_words(batch["excerpt"])
            token_counts = np.diff(words.bounds) - config.shingle_words + 1
            window_idx, token_offset = expand_segments(token_counts)
            tokens = rolling_hashes(words.hashes, config.shingle_words)[
                words.bounds[window_idx] + token_offset
            ]
            block_ids, first, begin = (
                batch[name].to_numpy() for name in ("block", "first", "begin")
            )
            is_query = batch["asks"].to_numpy(zero_copy_only=False)
            doc_ids = _get_int_field(batch["doc"], "doc_id")
            unmatched_start, unmatched_stop = (
                (_get_int_field(batch["uncut"], name) - first)[window_idx]
                for name in ("first", "stop")
            )
            is_matched = (token_offset + config.shingle_words <= unmatched_start) | (
                token_offset >= unmatched_stop
            )
            blocks = WindowBlocks(
                tokens,
                sizes_to_offsets(token_counts),
                block_ids,
                is_query,
                _hash_doc_keys(batch["doc"]),
                first,
                is_matched,
            )
            for matches in WindowJoin(
                blocks, config.width, config.min_words, config.threshold
            ).matches():
                query_idx = matches.asker
                stop = matches.stop + config.shingle_words - 1
                yield pa.record_batch(
                    {
                        "doc": batch["doc"].take(query_idx),
                        "first": first[query_idx] + matches.head,
                        "stop": first[query_idx] + stop,
                        "begin": begin[query_idx]
                        + words.begins[words.bounds[query_idx] + matches.head],
                        "end": begin[query_idx]
                        + words.ends[words.bounds[query_idx] + stop - 1],
                        "source_id": doc_ids[matches.holder],
                        "similarity": matches.similarity,
                    }
                )

    return (
        block_assignments.repartition(
            get_shuffle_partitions(block_assignments.sparkSession), "block"
        )
        .sortWithinPartitions("block", "doc", "turn", "asks")
        .mapInArrow(compare_batches, f"doc {DOC_TYPE}, {_REPEAT_SCHEMA}")
    )
