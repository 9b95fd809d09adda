"""Jobs that explain the model's features and compare chat traffic with the training corpus."""

from pyspark.sql import DataFrame, SparkSession

from chatlens.operators import corpus, vocabulary
from chatlens.plans.shipped import load_bundled_detector, load_bundled_model
from chatlens.sources.tables import read_repartitioned


def _read_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.examples(read_repartitioned(spark, data_dir, "labelled_posts"))


def model_bucket_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hash buckets that the current model splits on, with the most frequent token in each."""
    return vocabulary.compute_bucket_usage(
        _read_examples(spark, data_dir), load_bundled_model(spark, data_dir)
    )


def hash_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct tokens per bucket, to check whether the hash width suits the corpus."""
    return vocabulary.compute_bucket_collisions(_read_examples(spark, data_dir))


def label_word_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the label leakage of each label word, and check whether cleaning removes the word."""
    return vocabulary.compute_label_leakage(_read_examples(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the weekly feature drift of chat traffic relative to the training corpus."""
    return vocabulary.compute_weekly_drift(
        read_repartitioned(spark, data_dir, "chat_messages"),
        _read_examples(spark, data_dir),
    )


def unseen_token_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the out-of-vocabulary rate of chat text per language, to show where sentiment is unreliable."""
    messages = read_repartitioned(spark, data_dir, "chat_messages").select(
        "archive_id", "message"
    )
    return vocabulary.unseen_tokens(
        load_bundled_detector(spark, data_dir).label(messages),
        _read_examples(spark, data_dir),
    )


def sentiment_top_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most discriminative tokens for each predicted sentiment, positive and negative."""
    return vocabulary.find_discriminative_tokens(
        read_repartitioned(spark, data_dir, "chat_messages"),
        load_bundled_model(spark, data_dir),
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the weekly growth of the chat vocabulary, for sizing the hash width."""
    return vocabulary.estimate_vocabulary_growth(
        read_repartitioned(spark, data_dir, "chat_messages")
    )


def approx_frequent_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent chat tokens and report their buckets, without counting every rare token."""
    return vocabulary.estimate_frequent_tokens(
        read_repartitioned(spark, data_dir, "chat_messages")
    )
