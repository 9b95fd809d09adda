"""Language detection and evaluation jobs."""

from pyspark.sql import DataFrame, SparkSession

from chatlens.operators import language_quality
from chatlens.plans.shipped import load_bundled_detector
from chatlens.sources.tables import read_repartitioned, read_table


def detect_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most likely language of each archived message, or ``unknown``."""
    messages = read_repartitioned(spark, data_dir, "chat_messages").select(
        "archive_id", "message"
    )
    return load_bundled_detector(spark, data_dir).label(messages).drop("message")


def language_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's candidate languages with probability >= 0.1, to identify ambiguous detections."""
    messages = read_repartitioned(spark, data_dir, "chat_messages").select(
        "archive_id", "message"
    )
    return load_bundled_detector(spark, data_dir).candidates(messages).drop("message")


def unknown_language_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why messages have no detected language and which scripts lack a profile."""
    messages = read_repartitioned(spark, data_dir, "chat_messages")
    return language_quality.diagnose_unknown_languages(
        messages, load_bundled_detector(spark, data_dir)
    )


def sampled_language_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the archive's language distribution from a reproducible 10% random sample."""
    messages = read_table(spark, data_dir, "chat_messages")
    return language_quality.estimate_language_shares(
        messages, load_bundled_detector(spark, data_dir)
    )


def language_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of the bundled profiles on the labelled samples."""
    samples = read_repartitioned(spark, data_dir, "language_samples")
    return language_quality.confusion_matrix(
        samples, load_bundled_detector(spark, data_dir)
    )


def language_accuracy_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accuracy by word count, to find the minimum text length for reliable detection."""
    samples = read_repartitioned(spark, data_dir, "language_samples")
    return language_quality.accuracy_by_length(
        samples, load_bundled_detector(spark, data_dir)
    )


def cross_validate_language_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate profiles built from the labelled samples and report holdout metrics per language."""
    return language_quality.cross_validate(
        read_repartitioned(spark, data_dir, "language_samples")
    )
