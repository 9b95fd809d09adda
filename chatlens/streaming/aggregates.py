"""Tables of running aggregates. None uses a watermark, because late rows must still be counted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatlens.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    epoch_seconds,
    round_down,
    sent_seconds,
)
from chatlens.operators.chats import filter_dated_chat_messages
from chatlens.operators.enrichment import Enricher
from chatlens.operators.sentiment import (
    SentimentModel,
    count_negatives,
    count_positives,
)
from chatlens.stores.loads import DELETED_COLUMN, AppendTable, KeyedTable
from chatlens.streaming.running import FollowMode, start_upserts
from chatlens.streaming.scorer import ScorerOutput, start_consumer


def hourly_table(spark: SparkSession, output: str) -> KeyedTable:
    schema = "hour_start bigint, lang string, messages bigint, positives bigint, negatives bigint"
    return KeyedTable(spark, f"{output}/hours", schema, ["hour_start", "lang"])


def set_aside_table(spark: SparkSession, output: str) -> AppendTable:
    return AppendTable(spark, f"{output}/set_aside")


def start_hourly_counts(
    records: DataFrame,
    enrich: Enricher,
    output: str,
    max_delay: int = DAY_SECONDS,
    follow: FollowMode = False,
) -> StreamingQuery:
    """Aggregate a topic's message and sentiment counts by event-time hour and language.

    A record is quarantined if it has no valid event time or was logged more than ``max_delay`` seconds after it.
    Unlike a watermark, this check depends only on the record, so the counts are independent of arrival order.
    """
    counts_table = hourly_table(records.sparkSession, output)
    quarantine_table = set_aside_table(records.sparkSession, output)
    event_time = F.col("time")
    reason = F.when(event_time.isNull(), "undated").when(
        epoch_seconds("log_time") > event_time + max_delay, "late"
    )

    def merge_counts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).alias(name) for name in ("messages", "positives", "negatives")
        ]
        return existing.unionByName(incoming).groupBy(*counts_table.keys).agg(*sums)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        flagged = batch.withColumn("time", sent_seconds()).withColumn("reason", reason)
        quarantine_table.append(
            batch_id, enrich(flagged.filter(F.col("reason").isNotNull()))
        )
        counts = (
            enrich(flagged.filter(F.col("reason").isNull()))
            .groupBy(round_down("time", HOUR_SECONDS).alias("hour_start"), "lang")
            .agg(F.count("*").alias("messages"), count_positives(), count_negatives())
        )
        counts_table.merge(batch_id, counts, merge_counts)

    return start_consumer(
        records,
        ScorerOutput(records.sparkSession, output),
        output,
        process_batch,
        follow,
    )


def alerts_table(spark: SparkSession, output: str) -> KeyedTable:
    schema = "chat_id string, window_start bigint, scored bigint, negatives bigint"
    return KeyedTable(spark, f"{output}/alerts", schema, ["chat_id", "window_start"])


def start_negative_alerts(
    messages: DataFrame,
    model: SentimentModel,
    output: str,
    window: str = "1 hour",
    slide: str = "15 minutes",
    min_scored: int = 5,
    follow: FollowMode = False,
) -> StreamingQuery:
    """Maintain a table of alerts for sliding windows in which most of a chat's messages are negative.

    An alert is deleted if late rows leave its window without a negative majority.
    """
    text_messages = filter_dated_chat_messages(
        messages.filter(F.col("message").isNotNull())
    )
    counts = (
        text_messages.withColumn("sentiment", model.sentiment("message"))
        .groupBy("chat_id", F.window(F.timestamp_seconds("time"), window, slide))
        .agg(F.count("*").alias("scored"), count_negatives())
    )
    # Counts only increase, so a window below min_scored has no earlier alert to delete.
    changes = counts.filter(F.col("scored") >= min_scored).withColumns(
        {
            "window_start": F.unix_seconds("window.start"),
            DELETED_COLUMN: 2 * F.col("negatives") <= F.col("scored"),
        }
    )
    return start_upserts(
        changes, alerts_table(messages.sparkSession, output), output, follow
    )


def scoreboard_table(spark: SparkSession, output: str) -> KeyedTable:
    schema = (
        "chat_id string, messages bigint, positives bigint, negatives bigint, last_archive_id bigint,"
        " last_title string, last_sentiment double"
    )
    return KeyedTable(spark, f"{output}/chats", schema, ["chat_id"])


def start_scoreboard(
    messages: DataFrame, model: SentimentModel, output: str, follow: FollowMode = False
) -> StreamingQuery:
    """Maintain one row per chat with running totals and the chat title and sentiment from its latest message."""
    latest = F.struct(
        "archived_at",
        F.col("archive_id").alias("last_archive_id"),
        F.col("chat_title").alias("last_title"),
        F.col("sentiment").alias("last_sentiment"),
    )
    chats = (
        messages.filter(F.col("chat_id").isNotNull())
        .withColumn("sentiment", model.sentiment("message"))
        .groupBy("chat_id")
        .agg(
            F.count("*").alias("messages"),
            count_positives(),
            count_negatives(),
            F.max(latest).alias("latest"),
        )
    )
    return start_upserts(
        chats.select("*", "latest.*"),
        scoreboard_table(messages.sparkSession, output),
        output,
        follow,
    )
