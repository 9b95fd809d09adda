"""Sessionization: group each chat's messages into sessions separated by an inactivity gap.

Spark's ``session_window`` either drops late rows or rewrites every session in each batch, and it sorts
all of a chat's rows in one task. Instead, rows are pre-aggregated into time slots as long as the gap, which
cannot span a session boundary. Only those aggregates are sorted and merged with the existing sessions.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatlens.functions.times import round_down
from chatlens.operators.chats import filter_dated_chat_messages
from chatlens.operators.joins import prepare_semi_join_keys
from chatlens.operators.sentiment import NEGATIVE, SentimentModel
from chatlens.stores.loads import DELETED_COLUMN, KeyedTable
from chatlens.streaming.running import FollowMode, start_foreach_batch
from chatlens.workspace import cached

SESSION_GAP_SECONDS = 1_800
_SENTIMENT_EVENT_TYPE = "struct<time: bigint, archive_id: bigint, sentiment: double>"


def sessions_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table with one row per session.

    ``opening`` and ``closing`` are the session's first and last events with a non-null sentiment.
    """
    schema = (
        "chat_id string, first_time bigint, last_time bigint, messages bigint, negatives bigint,"
        f" opening {_SENTIMENT_EVENT_TYPE}, closing {_SENTIMENT_EVENT_TYPE}"
    )
    keys = ["chat_id", "first_time"]
    return KeyedTable(
        spark,
        f"{output}/sessions",
        schema,
        keys,
        bucket_by=["chat_id"],
        sort_by=["last_time"],
    )


def read_sessions(spark: SparkSession, output: str) -> DataFrame:
    """Read all sessions, including open ones, with their opening and closing sentiment."""
    sentiment_columns = {
        f"{name}_sentiment": F.col(f"{name}.sentiment")
        for name in ("opening", "closing")
    }
    return (
        sessions_table(spark, output)
        .read()
        .withColumns(sentiment_columns)
        .drop("opening", "closing")
    )


def start_sessions(
    messages: DataFrame,
    model: SentimentModel,
    output: str,
    max_pause: int = SESSION_GAP_SECONDS,
    follow: FollowMode = False,
) -> StreamingQuery:
    """Start a query that maintains the sessions table. A late row can extend a session or merge two."""
    table = sessions_table(messages.sparkSession, output)
    scored = filter_dated_chat_messages(messages).withColumn(
        "sentiment", model.sentiment("message")
    )
    sentiment_event = F.when(
        F.col("sentiment").isNotNull(), F.struct("time", "archive_id", "sentiment")
    )
    single_message_sessions = scored.select(
        "chat_id",
        F.col("time").alias("first_time"),
        F.col("time").alias("last_time"),
        F.lit(1).alias("messages"),
        F.col("sentiment").eqNullSafe(NEGATIVE).cast("int").alias("negatives"),
        sentiment_event.alias("opening"),
        sentiment_event.alias("closing"),
    )

    def upsert_sessions(batch: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            return
        aggregated = batch.groupBy(
            "chat_id", round_down("first_time", max_pause).alias("slot")
        ).agg(*_session_merge_aggregates())
        with cached(aggregated.drop("slot")) as slots:
            existing = table.read(
                slots,
                lambda versions: _filter_mergeable_sessions(versions, slots, max_pause),
            )
            table.upsert(batch_id, _compute_session_changes(existing, slots, max_pause))

    return start_foreach_batch(single_message_sessions, upsert_sessions, output, follow)


def _session_merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge partial sessions into one."""
    return [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("messages").alias("messages"),
        F.sum("negatives").alias("negatives"),
        F.min("opening").alias("opening"),
        F.max("closing").alias("closing"),
    ]


def _filter_mergeable_sessions(
    existing: DataFrame, slots: DataFrame, max_pause: int
) -> DataFrame:
    """Keep the sessions that ended at most ``max_pause`` seconds before their chat's earliest new row, or later."""
    cutoffs = slots.groupBy(F.col("chat_id").alias("active_chat")).agg(
        (F.min("first_time") - max_pause).alias("since")
    )
    join_condition = (F.col("chat_id") == F.col("active_chat")) & (
        F.col("last_time") >= F.col("since")
    )
    # A literal bound is pushed down to the scan, which skips the row groups of older sessions.
    recent = existing.filter(
        F.col("last_time") >= cutoffs.agg(F.min("since")).first()[0]
    )
    return recent.join(prepare_semi_join_keys(cutoffs), join_condition, "left_semi")


def _compute_session_changes(
    existing: DataFrame, slots: DataFrame, max_pause: int
) -> DataFrame:
    """Return upserts for sessions affected by the new slots, and tombstones for existing ones that now start earlier."""
    partial_sessions = existing.withColumn(
        "stored_as", F.col("first_time")
    ).unionByName(slots, allowMissingColumns=True)
    chat_window = Window.partitionBy("chat_id").orderBy("first_time", "stored_as")
    previous_end = F.max("last_time").over(
        chat_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessions = (
        partial_sessions.withColumn(
            "after_pause", F.col("first_time") - previous_end > max_pause
        )
        .withColumn("session_no", F.count_if("after_pause").over(chat_window))
        .groupBy("chat_id", "session_no")
        .agg(
            *_session_merge_aggregates(),
            F.collect_list("stored_as").alias("stored_as"),
            F.count("*").alias("parts"),
        )
        .filter(F.col("parts") > F.size("stored_as"))
    )
    exploded = sessions.withColumn(
        "key_time", F.explode(F.array_union(F.array("first_time"), "stored_as"))
    )
    return exploded.withColumns(
        {
            DELETED_COLUMN: F.col("key_time") != F.col("first_time"),
            "first_time": F.col("key_time"),
        }
    )
