"""Train and apply a separate sentiment model for each language with enough labelled posts."""

import logging
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.functions.columns import with_pushdown_barrier
from chatlens.operators import corpus, evaluation
from chatlens.operators.balancing import balance
from chatlens.operators.boosting import (
    STANDARD_BOOSTING,
    Boosting,
    fit,
    hashed_examples,
)
from chatlens.operators.experiments import fit_in_parallel
from chatlens.operators.features import build_previews
from chatlens.operators.language import UNKNOWN, LanguageDetector
from chatlens.operators.literals import create_literal_df
from chatlens.operators.sentiment import SentimentModel, margin_to_sentiment
from chatlens.plans.shipped import load_bundled_detector
from chatlens.sources.models import load_models, models_to_dataframe
from chatlens.sources.tables import read_repartitioned, write_and_read
from chatlens.workspace import Scratch, new_scratch_path

log = logging.getLogger(__name__)

MIN_CLASS_SIZE = 100
LANGUAGES_SCHEMA = "lang string, class_size bigint, has_model boolean"


def train_and_score_by_language(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    boosting: Boosting = STANDARD_BOOSTING,
) -> DataFrame:
    """Train a model per language and score each archived message with the model for its detected language."""
    output = output or new_scratch_path(spark, "language-models")
    detector = load_bundled_detector(spark, data_dir)
    train_by_language(
        read_repartitioned(spark, data_dir, "labelled_posts"),
        detector,
        output,
        boosting,
    )
    messages = read_repartitioned(spark, data_dir, "chat_messages").select(
        "archive_id", "message"
    )
    return score_by_language(messages, detector, output).select(
        "archive_id", "lang", "class_size", "sentiment"
    )


def train_by_language(
    posts: DataFrame,
    detector: LanguageDetector,
    output: str,
    boosting: Boosting = STANDARD_BOOSTING,
    min_class_size: int = MIN_CLASS_SIZE,
) -> None:
    """Preview the posts, then split, balance and fit a model for each language with enough posts of both labels.

    Writes three tables under ``output``: ``models`` (each named after its language), ``accuracy`` (per split
    and label) and ``languages`` (the minority class size of every language, including those without a model).
    """
    spark = posts.sparkSession
    build_previews(posts, features=boosting.features).show(truncate=80)
    print(f"Rejected posts: {corpus.get_rejected_rows(posts).count():,}")
    with Scratch(spark, "language-models") as scratch:
        detected = corpus.with_split(
            detector.label(corpus.examples(posts)), seed=boosting.seed
        )
        hashed = hashed_examples(detected, boosting.features)
        examples = write_and_read(
            hashed.hint("rebalance", "lang"), scratch.folder(), partition_by="lang"
        )
        counts = defaultdict(lambda: dict.fromkeys(corpus.LABELS, 0))
        for lang, label, count in (
            examples.filter(F.col("lang") != UNKNOWN)
            .groupBy("lang", "label")
            .count()
            .collect()
        ):
            counts[lang][label] = count
        class_sizes = {
            lang: min(label_counts.values())
            for lang, label_counts in sorted(counts.items())
        }
        trainable = [
            lang for lang, size in class_sizes.items() if size >= min_class_size
        ]
        if skipped := [lang for lang in class_sizes if lang not in trainable]:
            log.warning(
                "Fewer than %d posts of a label, so no model for: %s",
                min_class_size,
                ", ".join(skipped),
            )

        def train_model(lang: str) -> tuple[SentimentModel, list[tuple]]:
            lang_df = examples.filter(F.col("lang") == lang).drop("lang")
            lang_df = lang_df.filter(
                balance(lang_df, "label", corpus.LABELS, "post_id", boosting.seed).kept
            )
            fitted = fit(corpus.filter_train_split(lang_df), boosting)
            report = evaluation.recall_report(
                fitted.predict_hashed(lang_df), "split", corpus.SPLITS, "split_error"
            )
            return fitted.export(spark, lang), [
                (lang, *row) for row in report.collect()
            ]

        results = fit_in_parallel(train_model, trainable, examples, disjoint=True)
    accuracy_schema = "lang string, split string, label int, total bigint, correct bigint, recall double, split_error double"
    tables = {
        "models": models_to_dataframe(spark, *(model for model, _ in results)),
        "accuracy": create_literal_df(
            spark, [row for _, report in results for row in report], accuracy_schema
        ),
        "languages": create_literal_df(
            spark,
            [(*item, item[0] in trainable) for item in class_sizes.items()],
            LANGUAGES_SCHEMA,
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{output}/{name}")


def score_by_language(
    messages: DataFrame, detector: LanguageDetector, model_dir: str
) -> DataFrame:
    """Add ``lang``, ``class_size`` and ``sentiment`` (null if ``model_dir`` has no model for the language)."""
    spark = messages.sparkSession
    models = load_models(spark, f"{model_dir}/models")
    df = detector.label(messages).withColumn("lang", with_pushdown_barrier("lang"))
    df = df.withColumn("sentiment", _predict_sentiment_by_language(models))
    # Safe to broadcast: at most one row per language profile.
    class_sizes = F.broadcast(
        spark.read.schema(LANGUAGES_SCHEMA)
        .parquet(f"{model_dir}/languages")
        .drop("has_model")
    )
    joined = df.join(class_sizes, "lang", "left").fillna(0, ["class_size"])
    return joined.select(*messages.columns, "lang", "class_size", "sentiment")


def _predict_sentiment_by_language(models: Sequence[SentimentModel]) -> Column:
    margins = [
        model.margin(F.when(F.col("lang") == model.name, F.col("message")))
        for model in models
    ]
    return margin_to_sentiment(F.coalesce(*margins, F.lit(None).cast("double")))
