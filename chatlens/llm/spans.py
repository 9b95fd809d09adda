"""Utilities for extracting, merging and removing byte spans of documents.

A span is a half-open range ``[begin, end)`` of zero-based UTF-8 byte offsets in the document keyed by ``doc``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.columns import bind_once
from chatlens.operators.joins import broadcast_if_small, prepare_semi_join_keys

DOC_TYPE = "struct<doc_id: bigint, version: int>"
# Spans are fetched in one list per 64 KB region, which bounds the list size regardless of document length.
_REGION_BITS = 16


def doc_key() -> Column:
    """Build a composite key of id and text hash, so rows with the same id but different texts never share spans."""
    # Match the stored key's type exactly. Otherwise a join would cast the key and trigger another shuffle.
    return F.struct("doc_id", F.hash("text")).cast(DOC_TYPE)


def text_bytes() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary")


def select_contents(documents: DataFrame) -> DataFrame:
    """Select the document key as ``doc`` and the text's bytes as ``content``."""
    return documents.select(doc_key().alias("doc"), text_bytes().alias("content"))


def select_referenced_contents(df: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the rows of ``texts`` referenced by ``df``, deduplicated by ``doc``.

    If only a few documents are referenced, the other texts are never shuffled.
    """
    return texts.join(
        prepare_semi_join_keys(df.select("doc").distinct()), "doc", "semi"
    ).dropDuplicates(["doc"])


def _slice_bytes(content: Column, begin: Column, end: Column) -> Column:
    return F.substring(content, (begin + 1).cast("int"), (end - begin).cast("int"))


def with_excerpts(spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each span's bytes as ``excerpt``. ``texts`` has the columns returned by ``select_contents``."""
    span_struct = F.struct(*(name for name in spans.columns if name != "doc"))
    spans_by_region = spans.groupBy("doc", F.shiftright("begin", _REGION_BITS)).agg(
        F.collect_list(span_struct).alias("spans")
    )

    def add_excerpts(content: Column) -> Column:
        return F.transform(
            "spans",
            lambda span: span.withField(
                "excerpt", _slice_bytes(content, span.begin, span.end)
            ),
        )

    return spans_by_region.join(select_referenced_contents(spans, texts), "doc").select(
        "doc", F.inline(bind_once(F.col("content"), add_excerpts))
    )


def merge_spans(spans: DataFrame, **aggregates: Column) -> DataFrame:
    """Merge overlapping or adjacent spans and return one row per ``doc`` with a sorted ``spans`` array.

    ``aggregates`` are computed over the input spans of each merged span and added as extra fields.
    """
    doc_window = Window.partitionBy("doc").orderBy("begin", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_df = (
        spans.withColumn(
            "opens", F.coalesce(F.col("begin") > prev_max_end, F.lit(True))
        )
        .withColumn("union", F.count_if("opens").over(doc_window))
        .groupBy("doc", "union")
        .agg(
            F.min("begin").alias("begin"),
            F.max("end").alias("end"),
            *(agg_expr.alias(name) for name, agg_expr in aggregates.items()),
        )
    )
    return merged_df.groupBy("doc").agg(
        F.sort_array(F.collect_list(F.struct("begin", "end", *aggregates))).alias(
            "spans"
        )
    )


def attach_spans(df: DataFrame, merged_df: DataFrame) -> DataFrame:
    """Left-join the stored output of ``merge_spans`` on ``doc``. Unmatched rows get an empty ``spans`` array."""
    return df.join(broadcast_if_small(merged_df), "doc", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )


def count_span_bytes(spans: Column) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("bigint"),
        lambda total, span: total + span.end - span.begin,
    )


def remove_spans(content: Column, spans: Column) -> Column:
    """Concatenate the bytes of ``content`` outside ``spans``, which must be sorted and non-overlapping."""

    def extract_gaps(content_bytes: Column) -> Column:
        begins = F.array_prepend(spans.end, 0)
        ends = F.concat(spans.begin, F.array(F.length(content_bytes)))
        return F.zip_with(
            begins,
            ends,
            lambda begin, end: _slice_bytes(content_bytes, begin, end).cast("string"),
        )

    # Casts between binary and string preserve the bytes, even when a span splits a multi-byte character.
    return F.array_join(bind_once(content, extract_gaps), "").cast("binary")
