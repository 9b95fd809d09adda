"""Jobs that read, count, route, balance and split the labelled corpus."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chatlens.operators import corpus
from chatlens.operators.balancing import balance
from chatlens.sources.corpus_files import corpus_as_files, read_corpus
from chatlens.sources.tables import read_repartitioned, read_table, write_and_read
from chatlens.workspace import new_scratch_path

log = logging.getLogger(__name__)


def corpus_json_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the text and label from every non-blank line of the JSON Lines corpus.

    Parsed posts are written to the ``outcome=parsed`` partition. Lines that are not a single JSON object
    are written to ``outcome=quarantined`` with their raw text.
    """
    output = output or new_scratch_path(spark, "corpus")
    lines = read_corpus(spark, corpus_as_files(spark, data_dir))
    routed = lines.withColumn(
        "outcome", F.when(F.col("malformed"), "quarantined").otherwise("parsed")
    )
    return write_and_read(routed, output, "outcome").select(
        "message", "is_positive", "malformed"
    )


def corpus_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the JSON types of each top-level field across the corpus to expose type inconsistencies."""
    return corpus.infer_field_types(read_repartitioned(spark, data_dir, "corpus_lines"))


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sizes of the corpus, of its classes and of a balanced class, and how many members are usable."""
    return corpus.count_classes(read_table(spark, data_dir, "labelled_posts"))


def label_and_route_posts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each class member with its label or reject reason to ``outcome=accepted`` or ``outcome=rejected``."""
    output = output or new_scratch_path(spark, "routed-posts")
    members = corpus.label_or_reject(
        corpus.explode_classes(read_table(spark, data_dir, "labelled_posts"))
    )
    observation = Observation()
    routed = members.withColumn(
        "outcome", F.when(F.isnull("reject_reason"), "accepted").otherwise("rejected")
    )
    routed = routed.observe(
        observation,
        F.count("label").alias("accepted"),
        F.count("reject_reason").alias("rejected"),
    )
    written = write_and_read(routed, output, "outcome")
    log.info("Accepted %(accepted)d posts and rejected %(rejected)d.", observation.get)
    return written.select("post_id", "class_name", "label", "reject_reason")


def class_balance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Undersample to the minority class size, write the sample, and return all members with a ``kept`` flag."""
    output = output or new_scratch_path(spark, "balanced-posts")
    members = corpus.explode_classes(read_table(spark, data_dir, "labelled_posts"))
    sampling = balance(members, "class_name", list(corpus.CLASS_TEXTS), "post_id")
    corpus.label_or_reject(members.filter(sampling.kept)).write.parquet(output)
    class_size = F.lit(sampling.class_size).cast("bigint")
    return members.select(
        "post_id",
        "class_name",
        class_size.alias("class_size"),
        sampling.kept.alias("kept"),
    )


def train_validation_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """A repeatable 70/30 split of the examples, written to ``split=train`` and ``split=validation``."""
    output = output or new_scratch_path(spark, "split-posts")
    examples = corpus.with_split(
        corpus.examples(read_table(spark, data_dir, "labelled_posts"))
    )
    return write_and_read(examples, output, "split").select("post_id", "label", "split")
