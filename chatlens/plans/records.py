"""Jobs that process raw chat updates and topic records."""

from pyspark.sql import DataFrame, SparkSession

from chatlens.operators import envelopes, updates
from chatlens.operators.envelopes import ENVELOPE_FIELDS
from chatlens.sources.tables import read_repartitioned, read_table
from chatlens.sources.topics import FolderTopic, Topic
from chatlens.workspace import new_scratch_path

ARCHIVE_ORIGIN = "archive"


def flatten_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each new message that has a sender and a chat into the seven-field envelope."""
    return updates.flatten(read_table(spark, data_dir, "chat_updates"))


def update_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the updates received and forwarded during ingestion, by update type."""
    return updates.count_updates_by_kind(read_table(spark, data_dir, "chat_updates"))


def publish_archive(messages: DataFrame, topic: Topic) -> None:
    """Publish one record per archive row, keyed by its ``archive_id``."""
    topic.publish(
        envelopes.encode(
            messages, topic.name, envelopes.record_key(ARCHIVE_ORIGIN, "archive_id")
        )
    )


def republish_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the archive to a file-backed topic for replay and return the stored records."""
    topic = FolderTopic(output or new_scratch_path(spark, "topic"))
    publish_archive(read_repartitioned(spark, data_dir, "chat_messages"), topic)
    return envelopes.cast_records_to_text(
        topic.read(spark), ARCHIVE_ORIGIN, "archive_id"
    )


def decode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each topic record into its envelope fields and a validation status."""
    return _read_decoded_records(spark, data_dir).select(
        "topic", "log_partition", "log_offset", "status", *ENVELOPE_FIELDS
    )


def envelope_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid records and each type of validation failure per topic partition."""
    return envelopes.validation_report(_read_decoded_records(spark, data_dir))


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of send-to-topic latency, for choosing a late-data threshold."""
    return envelopes.delivery_lag(_read_decoded_records(spark, data_dir))


def _read_decoded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelopes.decode(read_repartitioned(spark, data_dir, "topic_records"))
