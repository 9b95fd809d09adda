"""Jobs that report sentiment and language metrics for chats and senders in the archive."""

from pyspark.sql import DataFrame, SparkSession

from chatlens.operators import chats
from chatlens.plans.shipped import (
    load_bundled_detector,
    load_bundled_enricher,
    load_bundled_model,
)
from chatlens.sources.tables import read_repartitioned


def _read_scored_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    sentiment = load_bundled_model(spark, data_dir).sentiment("message")
    return read_repartitioned(spark, data_dir, "chat_messages").withColumn(
        "sentiment", sentiment
    )


def chat_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by chat and sent date, with a seven-day rolling positive share."""
    return chats.daily_sentiment(_read_scored_messages(spark, data_dir))


def most_negative_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most negative chats per week for moderator review."""
    return chats.rank_negative_chats(_read_scored_messages(spark, data_dir))


def approx_active_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily distinct counts of active senders, active chats and senders of negative messages."""
    return chats.daily_reach(_read_scored_messages(spark, data_dir))


def sender_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each sender's activity and sentiment, including their longest streak of negative messages."""
    return chats.summarise_senders(
        read_repartitioned(spark, data_dir, "chat_messages"),
        load_bundled_model(spark, data_dir),
    )


def chat_language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each chat's language distribution and flag its primary language."""
    messages = read_repartitioned(spark, data_dir, "chat_messages")
    return chats.language_distribution(
        load_bundled_detector(spark, data_dir).label(messages)
    )


def language_sentiment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate message volume and sentiment by language and chat kind, with subtotals."""
    messages = read_repartitioned(spark, data_dir, "chat_messages")
    return chats.language_and_kind_cube(
        load_bundled_enricher(spark, data_dir)(messages)
    )
