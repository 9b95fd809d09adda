"""Token and hash bucket statistics for the corpus and for chat messages.

``examples`` has the columns ``post_id, label, message``; ``messages`` uses the archive schema.
"""

import math
from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.columns import with_pushdown_barrier, total
from chatlens.functions.sketches import distinct_sketch
from chatlens.functions.text import DEFAULT_FEATURIZER, Featurizer, clean
from chatlens.functions.times import week_of
from chatlens.operators.corpus import LABELS
from chatlens.operators.joins import lookup_join
from chatlens.operators.literals import create_literal_df
from chatlens.operators.ordering import get_shuffle_partitions, top_n_per_group
from chatlens.operators.sentiment import (
    SentimentModel,
    count_negatives,
    count_positives,
    margin_to_sentiment,
)

# Number of groups used to pre-aggregate top-k token sketches before the final merge.
_SKETCH_GROUPS = 64
# Approximate upper limit on the text each task processes when joining and counting tokens.
_TASK_TEXT_BYTES = 8 * 1024 * 1024


def _non_empty_tokens(features: Featurizer) -> Column:
    return F.array_remove(features.tokens("message"), "")


def _top_token() -> Column:
    """Return the ``token`` with the highest ``count``, breaking ties by ascending token order."""
    return F.min(
        F.when(F.col("token").isNotNull(), F.struct(-F.col("count"), "token"))
    )["token"]


def compute_bucket_collisions(
    examples: DataFrame, features: Featurizer = DEFAULT_FEATURIZER
) -> DataFrame:
    """Compute the distinct token count and the top token's share of occurrences for every hash bucket."""
    token_counts = (
        examples.select(F.explode(features.tokens("message")).alias("token"))
        .groupBy("token")
        .count()
    )
    all_buckets = examples.sparkSession.range(features.width).select(
        F.col("id").cast("int").alias("bucket")
    )
    return (
        token_counts.withColumn("bucket", features.bucket("token"))
        .unionByName(all_buckets, allowMissingColumns=True)
        .groupBy("bucket")
        .agg(
            F.count("token").alias("distinct_tokens"),
            total("count").alias("occurrences"),
            _top_token().alias("top_token"),
            (F.max("count") / F.sum("count")).alias("top_share"),
        )
    )


def compute_bucket_usage(examples: DataFrame, model: SentimentModel) -> DataFrame:
    """Compute split counts, example statistics and the top token for each bucket the model splits on."""
    split_counts = Counter(
        node.bucket for tree in model.trees for node in tree.splits()
    )
    tree_counts = Counter(
        bucket
        for tree in model.trees
        for bucket in {node.bucket for node in tree.splits()}
    )
    usage_rows = [
        (bucket, split_counts[bucket], tree_counts[bucket]) for bucket in split_counts
    ]
    split_buckets = create_literal_df(
        examples.sparkSession, usage_rows, "bucket int, splits bigint, trees bigint"
    )

    tokenized = examples.select(
        "label", model.features.tokens("message").alias("tokens")
    )
    hashed = tokenized.withColumn("buckets", model.features.hashed("tokens"))
    occurrences = (
        hashed.select(
            "label", "buckets", F.posexplode_outer("tokens").alias("at", "token")
        )
        .withColumn("bucket", F.get("buckets", F.col("at")))
        .filter(F.col("bucket").isin(list(split_counts)))
    )
    # Count each example only at its first token in a bucket, which avoids a distinct count.
    is_first = F.array_position("buckets", F.col("bucket")) == F.col("at") + 1
    token_counts = occurrences.groupBy("bucket", "token").agg(
        F.count("*").alias("count"),
        F.count_if(is_first).alias("examples"),
        F.count_if(is_first & (F.col("label") == 1)).alias("positives"),
    )
    bucket_stats = token_counts.groupBy("bucket").agg(
        F.sum("examples").alias("examples"),
        (F.sum("positives") / F.sum("examples")).alias("positive_share"),
        _top_token().alias("top_token"),
    )
    return split_buckets.join(bucket_stats, "bucket", "left").fillna({"examples": 0})


def compute_label_leakage(
    examples: DataFrame, features: Featurizer = DEFAULT_FEATURIZER
) -> DataFrame:
    """Count the examples containing each label word before and after cleaning, grouped by word and label."""
    texts = examples.select(
        "label",
        F.lower("message").alias("lowered"),
        clean("message", features.label_words).alias("cleaned"),
    )
    all_labels = create_literal_df(
        examples.sparkSession, [(label,) for label in LABELS], "label int"
    )
    match_count = F.count_if(F.col("lowered").contains(F.col("word")))
    return (
        texts.unionByName(all_labels, allowMissingColumns=True)
        .withColumn("word", F.explode(F.lit(list(features.label_words))))
        .groupBy("word", "label")
        .agg(
            F.count("lowered").alias("examples"),
            match_count.alias("with_word"),
            F.try_divide(match_count, F.count("lowered")).alias("share"),
            F.count_if(F.col("cleaned").contains(F.col("word"))).alias(
                "left_after_cleaning"
            ),
        )
    )


def compute_weekly_drift(
    messages: DataFrame, examples: DataFrame, features: Featurizer = DEFAULT_FEATURIZER
) -> DataFrame:
    """Compute the weekly total variation distance between the message and example bucket distributions."""
    bucket = F.explode(features.buckets("message")).alias("bucket")
    training_counts = (
        examples.select(bucket).groupBy("bucket").agg(F.count("*").alias("trained"))
    )
    weekly = messages.select(week_of("archived_at").alias("week_start"), bucket)
    weekly = weekly.groupBy("week_start", "bucket").agg(F.count("*").alias("seen"))

    # From here on there is at most one row per week and bucket.
    observed_buckets = weekly.groupBy("week_start").agg(
        F.collect_list(F.struct("bucket", "seen")).alias("occupied")
    )
    missing_buckets = F.transform(
        F.array_except(
            F.sequence(F.lit(0), F.lit(features.width - 1)), "occupied.bucket"
        ),
        lambda bucket_id: F.struct(
            bucket_id.alias("bucket"), F.lit(0).cast("bigint").alias("seen")
        ),
    )
    dense_counts = observed_buckets.select(
        "week_start", F.inline(F.concat("occupied", missing_buckets))
    )
    week_window = Window.partitionBy("week_start")
    dense_counts = (
        dense_counts.join(training_counts, "bucket", "left")
        .fillna({"trained": 0})
        .withColumns(
            {
                "tokens": F.sum("seen").over(week_window),
                "trained_tokens": F.sum("trained").over(week_window),
            }
        )
    )

    def multiply_as_decimal(left: str, right: str) -> Column:
        return F.col(left).cast("decimal(18,0)") * F.col(right).cast("decimal(18,0)")

    # Compare shares as integers over a common denominator so that ties are exact.
    abs_diff = F.abs(
        multiply_as_decimal("seen", "trained_tokens")
        - multiply_as_decimal("trained", "tokens")
    )
    denominator = multiply_as_decimal("tokens", "trained_tokens").cast("double")
    return (
        dense_counts.groupBy("week_start", "tokens", "trained_tokens")
        .agg(
            F.try_divide(F.sum(abs_diff).cast("double"), 2 * denominator).alias(
                "distance"
            ),
            F.when(
                denominator > 0, F.min_by("bucket", F.struct(-abs_diff, "bucket"))
            ).alias("top_bucket"),
        )
        .drop("trained_tokens")
    )


def unseen_tokens(
    labelled: DataFrame, examples: DataFrame, features: Featurizer = DEFAULT_FEATURIZER
) -> DataFrame:
    """Count out-of-vocabulary tokens (absent from all examples) in non-null messages, per ``lang``."""
    vocabulary = examples.select(
        F.explode(_non_empty_tokens(features)).alias("token")
    ).distinct()
    texts = labelled.filter(F.col("message").isNotNull())
    total_bytes = sum(
        df.agg(total(F.octet_length("message") + 1)).first()[0]
        for df in (texts, examples)
    )
    num_partitions = max(
        get_shuffle_partitions(labelled.sparkSession),
        math.ceil(total_bytes / _TASK_TEXT_BYTES),
    )
    tokens = texts.select(
        "archive_id",
        "lang",
        F.explode_outer(_non_empty_tokens(features)).alias("token"),
    )
    # If the join needs salting, adjacent rows share a salt, so each task looks up a token only a few times.
    salt_key = F.shiftright("archive_id", 14)
    flagged_tokens = lookup_join(
        tokens,
        vocabulary.withColumn("known", F.lit(True)),
        "token",
        salt_key,
        num_partitions,
    )
    per_message = (
        flagged_tokens.repartition(num_partitions, "archive_id")
        .groupBy("lang", "archive_id")
        .agg(F.count("token").alias("tokens"), F.count("known").alias("known"))
    )
    unseen_count = F.sum(F.col("tokens") - F.col("known"))
    return per_message.groupBy("lang").agg(
        F.count("*").alias("messages"),
        F.sum("tokens").alias("tokens"),
        unseen_count.alias("unseen_tokens"),
        F.try_divide(unseen_count, F.sum("tokens")).alias("unseen_share"),
        F.count_if(F.col("known") == 0).alias("blind_messages"),
    )


def find_discriminative_tokens(
    messages: DataFrame, model: SentimentModel, top_n: int = 25, min_messages: int = 5
) -> DataFrame:
    """Return the top tokens for each predicted sentiment, ranked by smoothed document frequency ratio."""
    tokenized = messages.select(
        with_pushdown_barrier(model.features.tokens("message")).alias("tokens")
    )
    scored = tokenized.withColumn(
        "sentiment", margin_to_sentiment(model.token_margin("tokens"))
    )
    message_tokens = scored.select(
        "sentiment",
        F.explode(F.array_distinct(F.array_remove("tokens", ""))).alias("token"),
    )
    token_counts = message_tokens.groupBy("token").agg(
        count_positives(), count_negatives()
    )
    unpivoted_counts = F.stack(
        F.lit(2),
        F.lit("positive"),
        "positives",
        "negatives",
        F.lit("negative"),
        "negatives",
        "positives",
    )
    candidates = (
        token_counts.select(
            "token", unpivoted_counts.alias("mood", "messages", "other_messages")
        )
        .filter(F.col("messages") >= min_messages)
        .withColumn("ratio", (F.col("messages") + 1) / (F.col("other_messages") + 1))
    )
    ranked = top_n_per_group(
        candidates, ["mood"], [F.desc("ratio"), F.desc("messages"), "token"], top_n
    )
    return ranked.select(
        "mood", "place", "token", "messages", "other_messages", "ratio"
    )


def estimate_vocabulary_growth(
    messages: DataFrame, features: Featurizer = DEFAULT_FEATURIZER
) -> DataFrame:
    """Estimate weekly and cumulative distinct token counts. Only HLL sketches are shuffled."""
    tokens = messages.select(
        week_of("archived_at").alias("week_start"),
        F.explode(_non_empty_tokens(features)).alias("token"),
    )
    weekly_sketches = tokens.groupBy("week_start").agg(
        F.count("*").alias("tokens"), distinct_sketch("token").alias("sketch")
    )
    # This unpartitioned window processes only one sketch per calendar week, regardless of message volume.
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("week_start"))
    return weekly_sketches.select(
        "week_start",
        "tokens",
        F.hll_sketch_estimate("sketch").alias("week_vocabulary"),
        F.hll_sketch_estimate(cumulative_sketch).alias("total_vocabulary"),
    )


def estimate_frequent_tokens(
    messages: DataFrame,
    features: Featurizer = DEFAULT_FEATURIZER,
    min_share: float = 0.0015,
) -> DataFrame:
    """Return tokens whose estimated share of occurrences is at least ``min_share``. Only sketches are shuffled.

    The sketch tracks enough tokens to keep every count's error below a sixth of ``min_share``.
    """
    max_items_tracked = round(16 / min_share)
    k = round(2 / min_share)
    tokens = messages.select(
        F.pmod(F.spark_partition_id(), F.lit(_SKETCH_GROUPS)).alias("group"),
        F.explode(features.tokens("message")).alias("token"),
    )
    partial_sketches = tokens.groupBy("group").agg(
        F.count("*").alias("count"),
        F.expr(f"approx_top_k_accumulate(token, {max_items_tracked})").alias("sketch"),
    )
    merged = partial_sketches.agg(
        F.sum("count").alias("all_tokens"),
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    top_tokens = merged.select(
        "all_tokens", F.inline(F.expr(f"approx_top_k_estimate(sketch, {k})"))
    )
    return top_tokens.filter(F.col("count") >= min_share * F.col("all_tokens")).select(
        F.col("item").alias("token"),
        features.bucket("item").alias("bucket"),
        F.col("count").alias("occurrences"),
        "all_tokens",
    )
