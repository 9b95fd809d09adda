"""Jobs that read, build and update language profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.functions.words import words
from chatlens.operators import profiles
from chatlens.operators.adaptation import adapt_profiles
from chatlens.operators.ordering import get_shuffle_partitions
from chatlens.plans.shipped import load_bundled_profiles
from chatlens.sources.profile_files import (
    export_profile_bodies,
    read_profiles,
    write_profiles,
)
from chatlens.sources.tables import read_repartitioned, read_table
from chatlens.stores.profiles import ProfileStore
from chatlens.workspace import new_scratch_path


def language_profile_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the bundled profiles to files and read them back as an n-gram table."""
    profiles_dir = new_scratch_path(spark, "profiles")
    export_profile_bodies(
        read_table(spark, data_dir, "language_profiles"), profiles_dir
    )
    return read_profiles(spark, profiles_dir).withColumn(
        "share", F.col("gram_count") / F.col("total")
    )


def char_ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sample's character 1-, 2- and 3-grams, in the format used by profiles."""
    # Repartition the texts up front to avoid shuffling the much larger exploded words and n-grams.
    samples = read_table(spark, data_dir, "language_samples").repartition(
        get_shuffle_partitions(spark), "sample_id"
    )
    return profiles.count_ngrams(samples, ["sample_id"], words("text"))


def build_language_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one profile file per language in the labelled samples and return the stored n-grams."""
    output = output or new_scratch_path(spark, "profiles")
    write_profiles(
        profiles.build_profiles(
            read_repartitioned(spark, data_dir, "language_samples")
        ),
        output,
    )
    return read_profiles(spark, output)


def merge_language_profiles(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    store: str | None = None,
    delivery_id: str = "language_samples",
) -> DataFrame:
    """Merge the labelled samples into a stored copy of the bundled profiles and write the result as files.

    Later runs can merge into the same ``store``; the merge is idempotent per ``delivery_id``.
    """
    output = output or new_scratch_path(spark, "profiles")
    bundled_profiles = load_bundled_profiles(spark, data_dir)
    profile_store = ProfileStore(
        spark, store or new_scratch_path(spark, "profile-store"), bundled_profiles
    )
    profile_store.add_samples(
        delivery_id, read_repartitioned(spark, data_dir, "language_samples")
    )
    write_profiles(profile_store.read(), output)
    old_counts = bundled_profiles.select(
        "lang", "gram", F.col("gram_count").alias("old_count")
    )
    merged = read_profiles(spark, output).join(old_counts, ["lang", "gram"], "left")
    return merged.select("lang", "gram", "old_count", "gram_count", "total")


def adapt_profiles_to_chats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Adapt the profiles to unlabelled chat text, write the final profiles, and report label changes per round."""
    adapted = adapt_profiles(
        read_repartitioned(spark, data_dir, "chat_messages"),
        load_bundled_profiles(spark, data_dir),
    )
    write_profiles(adapted.profiles, output or new_scratch_path(spark, "profiles"))
    return adapted.report
