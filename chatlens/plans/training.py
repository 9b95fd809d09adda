"""The sentiment model training pipeline and training experiment jobs."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.operators import corpus, evaluation, experiments
from chatlens.operators.balancing import balance
from chatlens.operators.boosting import (
    STANDARD_BOOSTING,
    Boosting,
    NotEnoughExamples,
    fit,
    fit_while_improving,
    hashed_examples,
    require_both_labels,
)
from chatlens.operators.features import build_previews
from chatlens.operators.literals import create_literal_df
from chatlens.operators.sentiment import SentimentModel, margin_to_sentiment
from chatlens.sources import files
from chatlens.sources.corpus_files import corpus_as_files, read_corpus
from chatlens.sources.models import MODEL_SCHEMA, load_model, save_model
from chatlens.sources.tables import read_repartitioned, read_table, write_and_read
from chatlens.workspace import Scratch, new_scratch_path

MALFORMED_LINE = "malformed_line"
LONGEST_BOOSTING = Boosting(trees=60)


class TrainingResult(NamedTuple):
    model: SentimentModel
    accuracy: DataFrame
    sample: DataFrame


def train_model(
    spark: SparkSession,
    corpus_path: str,
    model_path: str,
    report_path: str | None = None,
    name: str = "trained",
    boosting: Boosting = STANDARD_BOOSTING,
    on_previews: Callable[[DataFrame], None] | None = None,
) -> TrainingResult:
    """Train on labelled JSON Lines files and save the model to ``model_path``.

    Classes are downsampled to equal size, posts without a message are then rejected, and 30% of the rest are
    held out. ``report_path`` receives the parsed ``lines``, the ``quarantine`` of malformed lines and rejected
    posts, the ``accuracy`` per split and label, and a ``sample`` of 100 predictions. Before fitting,
    ``on_previews`` is called with a few token lists, feature vectors and rejected rows.
    """
    if files.exists(spark, model_path):
        raise FileExistsError(
            f"{model_path} exists already; a model is saved in a new folder."
        )
    report_path = report_path or new_scratch_path(spark, "training")
    lines = write_and_read(read_corpus(spark, corpus_path), f"{report_path}/lines")
    with Scratch(spark, "training") as scratch:
        posts = corpus.explode_classes(corpus.assign_post_ids(lines))
        hashed_posts = scratch.store(
            posts.withColumn("buckets", boosting.features.buckets("message"))
        )
        downsampling = balance(
            hashed_posts,
            "class_name",
            list(corpus.CLASS_TEXTS),
            "post_id",
            boosting.seed,
        )
        balanced = hashed_posts.filter(downsampling.kept)

        malformed = lines.filter("malformed").select(
            F.lit(MALFORMED_LINE).alias("reason"), "raw_line"
        )
        rejected = corpus.get_rejected_rows(balanced).select(
            F.col("reject_reason").alias("reason"), "class_name", "is_positive"
        )
        quarantine = malformed.unionByName(rejected, allowMissingColumns=True)
        quarantine = write_and_read(quarantine, f"{report_path}/quarantine")
        if empty_classes := [
            class_name for class_name, size in downsampling.sizes.items() if not size
        ]:
            raise NotEnoughExamples(
                f"Can't train: {corpus_path} has no {' and no '.join(empty_classes)} posts."
            )
        if on_previews:
            on_previews(build_previews(balanced, features=boosting.features))

        examples = corpus.with_split(
            corpus.examples(balanced, "buckets"), seed=boosting.seed
        )
        model = fit(corpus.filter_train_split(examples), boosting).export(spark, name)
        save_model(spark, model, model_path)

        totals = {
            "corpus_rows": lines.count(),
            "positives": downsampling.sizes["positive"],
            "negatives": downsampling.sizes["negative"],
            "class_size": downsampling.class_size,
            "rejected": quarantine.filter(
                F.col("reason") == corpus.NULL_MESSAGE
            ).count(),
        }
        predictions = examples.withColumn(
            "prediction", margin_to_sentiment(model.bucket_margin("buckets"))
        )
        accuracy = evaluation.recall_report(
            predictions, "split", corpus.SPLITS, "split_error"
        )
        accuracy = accuracy.withColumns(
            {column: F.lit(value).cast("bigint") for column, value in totals.items()}
        )
        return TrainingResult(
            model,
            write_and_read(accuracy, f"{report_path}/accuracy"),
            write_and_read(
                evaluation.sample_predictions(examples, model), f"{report_path}/sample"
            ),
        )


def train_on_corpus_lines(
    spark: SparkSession, data_dir: str, output: str, boosting: Boosting
) -> TrainingResult:
    """Train on the corpus in ``data_dir``, writing ``model`` and ``report`` under ``output``."""
    corpus_path = corpus_as_files(spark, data_dir)
    return train_model(
        spark, corpus_path, f"{output}/model", f"{output}/report", boosting=boosting
    )


def train_sentiment_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    boosting: Boosting = STANDARD_BOOSTING,
) -> DataFrame:
    """Train and save a model, and report its accuracy per split and label."""
    return train_on_corpus_lines(
        spark, data_dir, output or new_scratch_path(spark, "training"), boosting
    ).accuracy


def fit_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    boosting: Boosting = STANDARD_BOOSTING,
) -> DataFrame:
    """Fit a model on all examples without class balancing, save it and return its tree nodes."""
    output = output or new_scratch_path(spark, "model")
    examples = corpus.examples(read_table(spark, data_dir, "labelled_posts"))
    require_both_labels(examples)
    save_model(spark, fit(examples, boosting).export(spark, "all examples"), output)
    nodes = (
        spark.read.schema(MODEL_SCHEMA)
        .parquet(output)
        .select("tree_no", "weight", F.inline("nodes"))
    )
    return nodes.select(
        "tree_no", "node_id", "weight", "bucket", "threshold", "prediction", "examples"
    )


def model_save_reload(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    boosting: Boosting = STANDARD_BOOSTING,
) -> DataFrame:
    """Score each archived message with a fitted model, both before and after a save/load round trip."""
    output = output or new_scratch_path(spark, "model")
    fitted_model = fit(
        corpus.filter_train_split(_read_balanced_examples(spark, data_dir, boosting)),
        boosting,
    )
    save_model(spark, fitted_model.export(spark, "trained"), output)
    loaded_model = load_model(spark, output)
    messages = read_repartitioned(spark, data_dir, "chat_messages").select(
        "archive_id", "message"
    )
    scored = fitted_model.predict(messages, "fitted_sentiment")
    return scored.withColumn(
        "loaded_sentiment", loaded_model.sentiment("message")
    ).drop("message")


def cross_validate_sentiment(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    boosting: Boosting = STANDARD_BOOSTING,
) -> DataFrame:
    """Return out-of-fold predictions, writing them to ``predictions`` and per-fold metrics to ``folds``."""
    output = output or new_scratch_path(spark, "cross-validation")
    examples = corpus.examples(read_repartitioned(spark, data_dir, "labelled_posts"))
    predictions = write_and_read(
        experiments.cross_validate(examples, boosting=boosting), f"{output}/predictions"
    )
    fold_metrics = evaluation.recall_report(
        predictions, "fold", range(1, experiments.FOLDS + 1), "fold_error"
    )
    fold_metrics.write.parquet(f"{output}/folds")
    return predictions


def tune_depth_and_width(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    boosting: Boosting = STANDARD_BOOSTING,
) -> DataFrame:
    """Tune the hash width and tree depth on the corpus, and save the selected model."""
    tuning = experiments.tune_hyperparameters(
        _read_balanced_examples(spark, data_dir, boosting), boosting=boosting
    )
    save_model(spark, tuning.chosen, output or new_scratch_path(spark, "model"))
    return tuning.report


def boosting_early_stop(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    boosting: Boosting = LONGEST_BOOSTING,
    min_gain: float = 0.001,
) -> DataFrame:
    """Train with early stopping, save the trees up to the best validation round and return per-round losses."""
    with Scratch(spark, "early-stop") as scratch:
        examples = scratch.store(
            hashed_examples(
                _read_balanced_examples(spark, data_dir, boosting), boosting.features
            )
        )
        model, losses = fit_while_improving(
            examples, "stopped early", boosting, min_gain
        )
    best_round = 1 + min(range(len(losses)), key=lambda i: losses[i].validation)
    save_model(
        spark, model.first_trees(best_round), output or new_scratch_path(spark, "model")
    )
    rows = [
        (round_no, *loss, round_no == best_round)
        for round_no, loss in enumerate(losses, start=1)
    ]
    return create_literal_df(
        spark,
        rows,
        "round_no int, train_loss double, validation_loss double, is_best boolean",
    )


def learning_curve(
    spark: SparkSession, data_dir: str, boosting: Boosting = STANDARD_BOOSTING
) -> DataFrame:
    """Report errors with 10%, 30% and 100% of the training examples, to show whether more data would help."""
    return experiments.learning_curve(
        _read_balanced_examples(spark, data_dir, boosting), boosting=boosting
    )


def label_word_ablation(
    spark: SparkSession, data_dir: str, boosting: Boosting = STANDARD_BOOSTING
) -> DataFrame:
    """Measure how much label leakage inflates accuracy when the label words stay in the training text."""
    return experiments.label_word_ablation(
        _read_balanced_examples(spark, data_dir, boosting), boosting=boosting
    )


def _read_balanced_examples(
    spark: SparkSession, data_dir: str, boosting: Boosting
) -> DataFrame:
    return corpus.build_balanced_examples(
        read_table(spark, data_dir, "labelled_posts"), boosting.seed
    )
