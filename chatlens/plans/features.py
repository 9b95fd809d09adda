"""Tokenization and feature extraction jobs."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.functions.columns import with_pushdown_barrier
from chatlens.functions.numbers import has_only_numbers
from chatlens.functions.text import DEFAULT_FEATURIZER, clean
from chatlens.operators import corpus, features
from chatlens.sources.tables import read_repartitioned, read_table, write_and_read
from chatlens.workspace import new_scratch_path


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each post and remove the label words to prevent label leakage."""
    return read_table(spark, data_dir, "labelled_posts").select(
        "post_id", clean("message").alias("cleaned")
    )


def tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's input tokens for each post, with zero-based positions."""
    tokens = F.posexplode(DEFAULT_FEATURIZER.tokens("message")).alias(
        "token_no", "token"
    )
    return read_repartitioned(spark, data_dir, "labelled_posts").select(
        "post_id", tokens
    )


def hashed_term_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each example's label and term frequency vector, and return the non-zero hash buckets."""
    output = output or new_scratch_path(spark, "training-vectors")
    examples = corpus.examples(read_repartitioned(spark, data_dir, "labelled_posts"))
    vectors = write_and_read(features.with_features(examples).drop("message"), output)
    return features.term_counts(vectors).select(
        "post_id", "bucket", "label", "term_count"
    )


def message_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Featurize archived messages as in training, write the vectors, and return the non-zero hash buckets."""
    output = output or new_scratch_path(spark, "message-vectors")
    messages = read_repartitioned(spark, data_dir, "chat_messages").filter(
        F.col("message").isNotNull()
    )
    vectors = write_and_read(
        features.with_features(messages).select("archive_id", "features"), output
    )
    return features.term_counts(vectors)


def example_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a few token lists, feature vectors and rejected rows for inspecting the training data."""
    return features.build_previews(read_table(spark, data_dir, "labelled_posts"))


def parse_vector_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write numeric lines as dense ``vectors`` and invalid lines to ``quarantine``; return non-zero entries."""
    output = output or new_scratch_path(spark, "parsed-vectors")
    lines = read_repartitioned(spark, data_dir, "vector_lines")
    flagged_lines = lines.withColumn(
        "valid", with_pushdown_barrier(has_only_numbers("numbers"))
    )
    flagged_lines.filter("NOT valid").drop("valid").write.parquet(
        f"{output}/quarantine"
    )
    parsed_lines = features.with_entries(lines).filter(F.col("entries").isNotNull())
    dense_vectors = parsed_lines.select(
        "vector_id", array_to_vector("entries").alias("features")
    )
    vectors = write_and_read(dense_vectors, f"{output}/vectors")
    values = F.unwrap_udt("features")["values"]
    entries = vectors.withColumn("vector_size", F.size(values)).select(
        "vector_id",
        F.posexplode(values).alias("entry_no", "entry_value"),
        "vector_size",
    )
    return entries.filter(F.col("entry_value") != 0)
