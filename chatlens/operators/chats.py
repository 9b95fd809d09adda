"""Chat and sender reports, built from archive rows with ``sentiment``, ``lang`` or both.

The data can be heavily skewed towards one chat or sender, so every window here runs over aggregates or
over a block of bounded size, never over all of a chat's or sender's messages.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.columns import total
from chatlens.functions.sketches import distinct_sketch
from chatlens.functions.times import day_of, epoch_seconds, sent_seconds, week_of
from chatlens.operators.language import UNKNOWN
from chatlens.operators.literals import create_literal_df
from chatlens.operators.ordering import top_n_per_group
from chatlens.operators.sentiment import (
    NEGATIVE,
    POSITIVE,
    SentimentModel,
    count_negatives,
    count_positives,
)

TREND_DAYS = 7
# Length of the arrival-time blocks within which a sender's messages are sorted.
_SLOT_SECONDS = 60


def _positive_share(positives: Column, negatives: Column) -> Column:
    return F.try_divide(positives, positives + negatives)


def filter_dated_chat_messages(messages: DataFrame) -> DataFrame:
    """Keep rows with a chat ID and a valid date, adding the date as epoch seconds in ``time``."""
    timestamped = messages.filter(F.col("chat_id").isNotNull()).withColumn(
        "time", sent_seconds()
    )
    return timestamped.filter(F.col("time").isNotNull())


def daily_sentiment(scored: DataFrame) -> DataFrame:
    """Return sentiment counts per chat and send date, with daily and rolling seven-day positive shares."""
    daily_counts = (
        filter_dated_chat_messages(scored)
        .groupBy("chat_id", day_of("time").alias("sent_day"))
        .agg(F.count("*").alias("messages"), count_positives(), count_negatives())
    )
    week_window = (
        Window.partitionBy("chat_id")
        .orderBy(F.unix_date("sent_day"))
        .rangeBetween(1 - TREND_DAYS, 0)
    )
    return daily_counts.withColumns(
        {
            "positive_share": _positive_share(F.col("positives"), F.col("negatives")),
            "week_positive_share": _positive_share(
                F.sum("positives").over(week_window),
                F.sum("negatives").over(week_window),
            ),
        }
    )


def language_distribution(labelled: DataFrame) -> DataFrame:
    """Count text messages and senders per chat and language, flagging each chat's most common known language."""
    counts = (
        labelled.filter(F.col("chat_id").isNotNull() & F.col("message").isNotNull())
        .groupBy("chat_id", "lang")
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct("from_username").alias("senders"),
        )
    )
    chat_window = Window.partitionBy("chat_id")
    is_known = F.col("lang") != UNKNOWN
    is_top_ranked = (
        F.row_number().over(
            chat_window.orderBy(is_known.desc(), F.desc("messages"), "lang")
        )
        == 1
    )
    share = F.col("messages") / F.sum("messages").over(chat_window)
    return counts.select(
        "chat_id",
        "lang",
        "messages",
        share.alias("share"),
        "senders",
        (is_known & is_top_ranked).alias("is_main"),
    )


def language_and_kind_cube(labelled: DataFrame) -> DataFrame:
    """Aggregate volume and sentiment by language and chat kind, with subtotals labelled ``all``."""
    chat_id = F.col("chat_id")
    chat_kind = (
        F.when(chat_id.isNull(), "missing")
        .when(chat_id.startswith("-"), "group")
        .otherwise("private")
    )
    # Pre-aggregate per chat, because the cube expands each input row into four.
    per_chat = labelled.groupBy("lang", "chat_id").agg(
        F.count("*").alias("messages"), count_positives(), count_negatives()
    )
    cube = (
        per_chat.withColumn("chat_kind", chat_kind)
        .cube("lang", "chat_kind")
        .agg(
            F.sum("messages").alias("messages"),
            F.count_distinct("chat_id").alias("chats"),
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
        )
    )
    # A placeholder row guarantees a grand total, which a cube omits for empty input.
    placeholder = create_literal_df(
        labelled.sparkSession, [(None, None)], "lang string, chat_kind string"
    )
    counts = (
        cube.unionByName(placeholder, allowMissingColumns=True)
        .groupBy("lang", "chat_kind")
        .agg(
            *(
                total(name).alias(name)
                for name in ("messages", "chats", "positives", "negatives")
            )
        )
    )
    return counts.fillna("all").withColumn(
        "positive_share", _positive_share(F.col("positives"), F.col("negatives"))
    )


def rank_negative_chats(
    scored: DataFrame, top_n: int = 10, min_scored: int = 10
) -> DataFrame:
    """Return each week's top chats by negative share, among those with at least ``min_scored`` scored messages."""
    weekly_counts = (
        filter_dated_chat_messages(scored.filter(F.col("message").isNotNull()))
        .groupBy(week_of(day_of("time")).alias("week_start"), "chat_id")
        .agg(F.count("*").alias("scored"), count_negatives())
        .filter(F.col("scored") >= min_scored)
        .withColumn("negative_share", F.col("negatives") / F.col("scored"))
    )
    ranked = top_n_per_group(
        weekly_counts,
        ["week_start"],
        [F.desc("negative_share"), F.desc("scored"), "chat_id"],
        top_n,
    )
    return ranked.select(
        "week_start", "place", "chat_id", "scored", "negatives", "negative_share"
    )


def summarise_senders(messages: DataFrame, model: SentimentModel) -> DataFrame:
    """Score messages and return each sender's activity, latest name, sentiment counts and longest negative run."""
    with_sender = messages.filter(F.col("from_username").isNotNull())
    name_struct = F.when(
        F.col("user_full_name").isNotNull(),
        F.struct("archived_at", "archive_id", "user_full_name"),
    )
    scored = with_sender.select(
        "from_username",
        F.floor(epoch_seconds("archived_at") / _SLOT_SECONDS)
        .cast("bigint")
        .alias("block"),
        "archived_at",
        "archive_id",
        name_struct.alias("name"),
        model.sentiment("message").alias("sentiment"),
    )
    # Distinct chat counts aren't additive across blocks, so compute them in a separate two-column scan.
    chat_counts = with_sender.groupBy("from_username").agg(
        F.count_distinct("chat_id").alias("chats")
    )
    sentiment_columns = ("positives", "negatives", "longest_negative_run")
    summary = _merge_sender_blocks(scored).join(chat_counts, "from_username")
    return summary.select(
        "from_username", "messages", "chats", "latest_name", *sentiment_columns
    )


def _merge_sender_blocks(scored: DataFrame) -> DataFrame:
    """Return ``messages, latest_name, positives, negatives, longest_negative_run`` per sender.

    Within a block, a negative run is identified by the running count of positive rows (gaps and islands).
    Each block is reduced to its longest, leading (head) and trailing (tail) runs. A head continues the tail
    of the most recent earlier block that has a positive row.
    """
    block_window = Window.partitionBy("from_username", "block").orderBy(
        "archived_at", "archive_id"
    )
    runs = (
        scored.withColumn(
            "run", F.count_if(F.col("sentiment") == POSITIVE).over(block_window)
        )
        .groupBy("from_username", "block", "run")
        .agg(
            count_negatives(),
            F.count("*").alias("messages"),
            F.max("name").alias("name"),
        )
    )
    block_stats = runs.groupBy("from_username", "block").agg(
        F.sum("messages").alias("messages"),
        F.max("name").alias("name"),
        F.max("run").alias("positives"),
        F.sum("negatives").alias("negatives"),
        F.max("negatives").alias("longest"),
        total(F.when(F.col("run") == 0, F.col("negatives"))).alias("head"),
        F.max_by("negatives", "run").alias("tail"),
    )

    # Run boundaries are offsets into the sender's cumulative count of negative rows.
    sender_window = Window.partitionBy("from_username").orderBy("block")
    cumulative_negatives = F.sum("negatives").over(sender_window)
    block_stats = block_stats.withColumns(
        {
            "head_ends_at": cumulative_negatives - F.col("negatives") + F.col("head"),
            "tail_starts_at": F.when(
                F.col("positives") > 0, cumulative_negatives - F.col("tail")
            ),
        }
    )
    head_starts_at = F.max("tail_starts_at").over(
        sender_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_runs = block_stats.withColumn(
        "whole_head", F.col("head_ends_at") - F.coalesce(head_starts_at, F.lit(0))
    )
    return merged_runs.groupBy("from_username").agg(
        F.sum("messages").alias("messages"),
        F.max("name")["user_full_name"].alias("latest_name"),
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        F.max(F.greatest("longest", "whole_head")).alias("longest_negative_run"),
    )


def daily_reach(scored: DataFrame) -> DataFrame:
    """Estimate distinct senders, chats and negative senders per day, plus rolling seven-day distinct senders."""
    negative_sender = F.when(F.col("sentiment") == NEGATIVE, F.col("from_username"))
    daily_sketches = scored.groupBy(
        F.col("archived_at").cast("date").alias("archive_day")
    ).agg(
        F.count("*").alias("messages"),
        distinct_sketch("from_username").alias("senders"),
        distinct_sketch("chat_id").alias("chats"),
        distinct_sketch(negative_sender).alias("negative_senders"),
    )
    # An unpartitioned window is safe here: there is one row per calendar day, regardless of message volume.
    week_window = Window.orderBy(F.unix_date("archive_day")).rangeBetween(
        1 - TREND_DAYS, 0
    )
    sketches = daily_sketches.withColumn(
        "week_senders", F.hll_union_agg("senders").over(week_window)
    )
    sketch_columns = ("senders", "chats", "negative_senders", "week_senders")
    return sketches.withColumns(
        {name: F.hll_sketch_estimate(name) for name in sketch_columns}
    )
