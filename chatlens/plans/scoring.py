"""Batch scoring jobs that use the bundled model and language profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.operators import envelopes
from chatlens.operators.enrichment import ENRICHED_FIELDS
from chatlens.operators.features import with_entries
from chatlens.operators.sentiment import margin_to_sentiment
from chatlens.plans.shipped import load_bundled_enricher, load_bundled_model
from chatlens.sources.tables import read_repartitioned
from chatlens.sources.topics import MESSAGE_TOPIC


def score_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the margin and sentiment of each archived message; both are null if the text is null."""
    margin = load_bundled_model(spark, data_dir).margin("message")
    scored = read_repartitioned(spark, data_dir, "chat_messages").select(
        "archive_id", margin.alias("margin")
    )
    return scored.withColumn("sentiment", margin_to_sentiment("margin"))


def explain_message_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived message's top contributing token and whether the predicted class depends on it."""
    messages = read_repartitioned(spark, data_dir, "chat_messages").filter(
        F.col("message").isNotNull()
    )
    return (
        load_bundled_model(spark, data_dir)
        .explain(messages.select("archive_id", "message"))
        .drop("message")
    )


def score_vector_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score text-encoded feature vectors; invalid or wrong-sized vectors are flagged and left unscored."""
    model = load_bundled_model(spark, data_dir)
    size = F.array_size("entries")
    status = (
        F.when(size.isNull(), "invalid")
        .when(size != model.features.width, "wrong_size")
        .otherwise("ok")
    )
    lines = with_entries(read_repartitioned(spark, data_dir, "vector_lines"))
    scored = lines.select(
        "vector_id",
        status.alias("status"),
        model.vector_margin("entries").alias("margin"),
    )
    return scored.withColumn("sentiment", margin_to_sentiment("margin"))


def enrich_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich all valid records in the message topic with language and sentiment in a single batch.

    The output matches the streaming scorer's, so this job can be used as a fallback or to audit it.
    """
    records = read_repartitioned(spark, data_dir, "topic_records").filter(
        F.col("topic") == MESSAGE_TOPIC
    )
    valid_records = envelopes.decode(records).filter(envelopes.is_valid_envelope())
    return load_bundled_enricher(spark, data_dir)(valid_records).select(
        "log_partition", "log_offset", *ENRICHED_FIELDS
    )
