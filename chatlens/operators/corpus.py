"""Build training examples from labelled posts (``post_id, message, is_positive``)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.draws import SEED, uniform
from chatlens.functions.json_objects import field_types
from chatlens.operators.balancing import balance
from chatlens.operators.ordering import get_shuffle_partitions

# Class membership is a substring match on the raw label, so a post can be in both classes or in neither.
CLASS_TEXTS = {"positive": "true", "negative": "false"}
LABELS = (0, 1)
NULL_MESSAGE = "null_message"
TRAIN, VALIDATION = SPLITS = ("train", "validation")
TRAIN_SHARE = 0.7
_COPIES_PER_ROW = 10_000


def in_class(class_name: str) -> Column:
    return F.col("is_positive").contains(CLASS_TEXTS[class_name])


def in_any_class() -> Column:
    return in_class("positive") | in_class("negative")


def encoded_label() -> Column:
    """Encode the label as 1 for exactly ``true``, else 0. Note that ``untrue`` is in the positive class with label 0."""
    return (F.col("is_positive") == "true").cast("int")


def explode_classes(posts: DataFrame) -> DataFrame:
    """Return one row per post and matching class, with the class in ``class_name``."""
    class_names = F.array(*(F.when(in_class(name), name) for name in CLASS_TEXTS))
    exploded = posts.filter(in_any_class()).withColumn(
        "class_name", F.explode(class_names)
    )
    return exploded.filter(F.col("class_name").isNotNull())


def label_or_reject(posts: DataFrame) -> DataFrame:
    """Set ``label`` on rows that have a message and ``reject_reason`` on the rest."""
    has_message = F.col("message").isNotNull()
    return posts.withColumns(
        {
            "label": F.when(has_message, encoded_label()),
            "reject_reason": F.when(~has_message, NULL_MESSAGE),
        }
    )


def examples(posts: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``post_id, label, message`` and ``extra_columns`` from posts that have a message and a class."""
    valid_posts = posts.filter(in_any_class() & F.col("message").isNotNull())
    return valid_posts.select(
        "post_id", encoded_label().alias("label"), "message", *extra_columns
    )


def get_rejected_rows(posts: DataFrame) -> DataFrame:
    """Return the rows that have a class but no message, with their ``reject_reason``."""
    return label_or_reject(posts.filter(in_any_class() & F.col("message").isNull()))


def with_split(
    df: DataFrame, train_share: float = TRAIN_SHARE, seed: int = SEED
) -> DataFrame:
    """Add ``split``, derived deterministically from ``post_id`` so that it stays stable as the corpus grows."""
    is_train = uniform("post_id", "split", seed) < train_share
    return df.withColumn("split", F.when(is_train, TRAIN).otherwise(VALIDATION))


def filter_train_split(split_examples: DataFrame) -> DataFrame:
    return split_examples.filter(F.col("split") == TRAIN)


def build_balanced_examples(posts: DataFrame, seed: int = SEED) -> DataFrame:
    """Downsample the classes to equal size before dropping rejected rows, then split into train and validation."""
    exploded = explode_classes(posts)
    downsampling = balance(exploded, "class_name", list(CLASS_TEXTS), "post_id", seed)
    return with_split(examples(exploded.filter(downsampling.kept)), seed=seed)


def count_classes(posts: DataFrame) -> DataFrame:
    """Return one row of corpus and class counts. Accepted and rejected posts count once per class."""

    def count_memberships(condition: Column) -> Column:
        return F.count_if(in_class("positive") & condition) + F.count_if(
            in_class("negative") & condition
        )

    positives = F.count_if(in_class("positive"))
    negatives = F.count_if(in_class("negative"))
    return posts.agg(
        F.count("*").alias("total"),
        positives.alias("positives"),
        negatives.alias("negatives"),
        (F.count("*") - F.count_if(in_any_class())).alias("unlabelled"),
        F.least(positives, negatives).alias("class_size"),
        count_memberships(F.col("message").isNotNull()).alias("accepted"),
        count_memberships(F.col("message").isNull()).alias("rejected"),
    )


def assign_post_ids(corpus: DataFrame) -> DataFrame:
    """Assign each ``message, is_positive`` row a ``post_id`` that is independent of file layout and row order.

    The ID hashes the content and the row's number among its duplicates. Duplicates are counted and
    re-expanded in chunks, which spreads a heavily duplicated post across tasks. Only those posts are
    shuffled twice.
    """
    copy_counts = corpus.groupBy("message", "is_positive").agg(
        F.count("*").alias("copies")
    )
    overflow_starts = F.explode(
        F.sequence(F.lit(_COPIES_PER_ROW + 1), "copies", F.lit(_COPIES_PER_ROW))
    )
    overflow = copy_counts.filter(F.col("copies") > _COPIES_PER_ROW).withColumn(
        "first_copy", overflow_starts
    )
    overflow = overflow.repartition(
        get_shuffle_partitions(corpus.sparkSession),
        "message",
        "is_positive",
        "first_copy",
    )
    chunks = copy_counts.withColumn("first_copy", F.lit(1).cast("bigint")).union(
        overflow
    )
    last_copy = F.least(F.col("first_copy") + (_COPIES_PER_ROW - 1), "copies")
    numbered_copies = chunks.withColumn(
        "copy_no", F.explode(F.sequence("first_copy", last_copy))
    )
    post_id = F.xxhash64(
        "message",
        F.isnull("message"),
        "is_positive",
        F.isnull("is_positive"),
        "copy_no",
    )
    return numbered_copies.select(post_id.alias("post_id"), "message", "is_positive")


def infer_field_types(lines: DataFrame, column: str = "line") -> DataFrame:
    """Count the JSON types of each top-level field across all lines and infer a common type per field."""
    type_counts = (
        lines.select(F.inline(field_types(column)))
        .groupBy("field", "json_type")
        .count()
    )
    non_null_type = F.nullif("json_type", F.lit("null"))
    types = F.sort_array(F.collect_set(non_null_type).over(Window.partitionBy("field")))
    merged_type = (
        F.when(F.size(types) == 1, types[0])
        .when(types == F.lit(["fraction", "integer"]), "fraction")
        .otherwise("string")
    )
    return type_counts.select(
        "field",
        "json_type",
        F.col("count").alias("line_count"),
        merged_type.alias("merged_type"),
    )
