"""Ingest chat updates from a landing directory and publish them to a topic as keyed JSON records."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from chatlens.functions.columns import with_pushdown_barrier
from chatlens.functions.json_objects import parse_typed_object
from chatlens.operators import envelopes, updates
from chatlens.operators.literals import create_literal_df
from chatlens.sources import files
from chatlens.sources.tables import SCHEMAS
from chatlens.sources.topics import Topic
from chatlens.streaming.running import FollowMode, start

UPDATE_ORIGIN = "update"
QUARANTINE_SUFFIX = "-quarantine"
UNREADABLE, NO_ID, NO_SENDER, NO_CHAT = REASONS = (
    "unreadable_line",
    "no_id",
    "no_sender",
    "no_chat",
)


def parse_updates(lines: DataFrame) -> DataFrame:
    """Parse each non-blank text ``value`` into ``raw_line``, ``readable``, ``update_id`` and ``message``.

    A line is readable if it is exactly one UTF-8 JSON object whose field types match the update schema.
    """
    update = parse_typed_object(
        F.try_validate_utf8("value"), StructType.fromDDL(SCHEMAS["chat_updates"])
    )
    parsed = lines.filter(F.col("value").rlike(r"[^ \t]")).withColumn(
        "update", with_pushdown_barrier(update)
    )
    is_readable = F.col("update").isNotNull().alias("readable")
    return parsed.select(
        F.col("value").alias("raw_line"),
        is_readable,
        "update.update_id",
        "update.message",
    )


def read_updates(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream parsed updates from a directory of JSON Lines files."""
    files.ensure_folder(spark, path)
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return parse_updates(reader.text(path))


def quarantine_reason() -> Column:
    """Return the reason to quarantine a parsed line, or null if it is valid."""
    message = F.col("message")
    return (
        F.when(~F.col("readable"), UNREADABLE)
        .when(F.col("update_id").isNull(), NO_ID)
        .when(message.isNotNull() & message["from"].isNull(), NO_SENDER)
        .when(message.isNotNull() & message["chat"].isNull(), NO_CHAT)
    )


def to_records(parsed: DataFrame, topic_name: str) -> DataFrame:
    """Convert new messages to ``topic, key, value`` records, dropping edits and other update types.

    Invalid lines are routed to the quarantine topic with their reason and raw text, so a single write
    commits both outputs.
    """
    reason = F.col("reason")
    error_payload = F.when(
        reason.isNotNull(),
        F.to_json(F.struct(reason, F.col("raw_line").alias("update"))),
    )
    filtered = parsed.withColumn("reason", quarantine_reason()).filter(
        reason.isNotNull() | F.col("message").isNotNull()
    )
    flattened = filtered.select(
        "update_id", error_payload.alias("complaint"), *updates.envelope_columns()
    )
    return flattened.select(
        F.when(F.isnull("complaint"), topic_name)
        .otherwise(topic_name + QUARANTINE_SUFFIX)
        .alias("topic"),
        # Key invalid lines by payload hash so they don't collide with a valid redelivery of the same update.
        F.coalesce(
            F.sha2("complaint", 256), envelopes.record_key(UPDATE_ORIGIN, "update_id")
        ).alias("key"),
        F.coalesce("complaint", envelopes.envelope_json()).alias("value"),
    )


def deduplicate_by_key(records: DataFrame) -> DataFrame:
    """Deduplicate records by key without a watermark, keeping one state entry per key indefinitely.

    Streaming deduplication has no map-side step, so each Arrow batch is deduplicated first, without state or
    a shuffle. This stops a heavily duplicated update from skewing a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["key"].dictionary_encode().indices, return_index=True)[
                    1
                ]
            )

    return records.mapInArrow(deduplicate_batches, records.schema).dropDuplicates(
        ["key"]
    )


def start_ingest(
    parsed: DataFrame,
    topic: Topic,
    output: str,
    drop_redeliveries: bool = False,
    follow: FollowMode = False,
) -> StreamingQuery:
    """Publish a stream from ``read_updates`` with compression. The checkpoint is stored under ``output``."""
    records = to_records(parsed, topic.name)
    publisher = topic.publisher(
        deduplicate_by_key(records) if drop_redeliveries else records
    )
    return start(parsed.sparkSession, publisher, output, follow)


def quarantine_report(
    lines: DataFrame, published: DataFrame, quarantined: DataFrame
) -> DataFrame:
    """Count quarantined records per ``reason``, alongside the total lines read and published.

    Raises ``RuntimeError`` unless the published, quarantined and skipped (other update types) counts add up
    to the number of parsed lines.
    """
    is_other_type = quarantine_reason().isNull() & F.col("message").isNull()
    lines_read, skipped_count = lines.agg(
        F.count("*"), F.count_if(is_other_type)
    ).first()
    reason = F.get_json_object(F.col("value").cast("string"), "$.reason")
    quarantine_counts = dict(quarantined.groupBy(reason).count().collect())
    published_count = published.count()
    if (
        processed_count := published_count
        + sum(quarantine_counts.values())
        + skipped_count
    ) != lines_read:
        raise RuntimeError(
            f"Read {lines_read:,} lines, but can account for {processed_count:,}."
        )
    rows = [
        (name, quarantine_counts.get(name, 0), lines_read, published_count)
        for name in REASONS
    ]
    return create_literal_df(
        lines.sparkSession,
        rows,
        "reason string, set_aside bigint, lines_read bigint, published bigint",
    )
