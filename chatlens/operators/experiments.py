"""Experiments that fit several models. Examples need a ``split`` column unless noted otherwise."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from itertools import product
from typing import NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.functions.columns import with_pushdown_barrier
from chatlens.functions.draws import uniform
from chatlens.operators.balancing import balance
from chatlens.operators.boosting import (
    STANDARD_BOOSTING,
    Boosting,
    fit,
    fits_at_once,
    hashed_examples,
)
from chatlens.operators.corpus import LABELS, TRAIN, VALIDATION, filter_train_split
from chatlens.operators.literals import create_literal_df
from chatlens.operators.sentiment import SentimentModel, margin_to_sentiment
from chatlens.workspace import Scratch, store

FOLDS = 3
# Each concurrent fit uses one thread.
_MAX_DISJOINT_FITS = 32

Setting = TypeVar("Setting")
Outcome = TypeVar("Outcome")


class ErrorCounts(NamedTuple):
    examples: int = 0
    wrong: int = 0

    @property
    def error(self) -> float | None:
        return self.wrong / self.examples if self.examples else None


class TuningResult(NamedTuple):
    report: DataFrame
    chosen: SentimentModel


def count_errors_by_split(predictions: DataFrame) -> tuple[ErrorCounts, ErrorCounts]:
    """Return example and misclassification counts for the train and validation splits."""
    counts = predictions.groupBy("split").agg(
        F.count("*"), F.count_if(F.col("prediction") != F.col("label"))
    )
    counts_by_split = {
        split: ErrorCounts(num_examples, num_errors)
        for split, num_examples, num_errors in counts.collect()
    }
    return counts_by_split.get(TRAIN, ErrorCounts()), counts_by_split.get(
        VALIDATION, ErrorCounts()
    )


def cross_validate(
    examples: DataFrame, num_folds: int = FOLDS, boosting: Boosting = STANDARD_BOOSTING
) -> DataFrame:
    """Return out-of-fold predictions, balancing the classes in each training set. No ``split`` column is needed."""
    spark = examples.sparkSession
    fold_id = (
        F.floor(uniform("post_id", "fold", boosting.seed) * num_folds).cast("int") + 1
    )
    with_folds = store(
        hashed_examples(examples, boosting.features).withColumn("fold", fold_id)
    )

    def fit_excluding_fold(fold: int) -> SentimentModel:
        train_df = with_folds.filter(F.col("fold") != fold)
        balanced = train_df.filter(
            balance(train_df, "label", LABELS, "post_id", boosting.seed).kept
        )
        return fit(balanced, boosting).export(spark, f"without fold {fold}")

    models = fit_in_parallel(fit_excluding_fold, range(1, num_folds + 1), with_folds)
    fold_predictions = [
        margin_to_sentiment(
            model.bucket_margin(F.when(F.col("fold") == fold, F.col("buckets")))
        )
        for fold, model in enumerate(models, start=1)
    ]
    return with_folds.select(
        "post_id", "label", "fold", F.coalesce(*fold_predictions).alias("prediction")
    )


def tune_hyperparameters(
    examples: DataFrame,
    widths: Sequence[int] = (500, 2_000, 8_000),
    depths: Sequence[int] = (3, 6),
    boosting: Boosting = STANDARD_BOOSTING,
) -> TuningResult:
    """Grid-search hash width and tree depth for the lowest validation error, preferring the smaller model on ties."""
    spark = examples.sparkSession
    grid = sorted(product(widths, depths))
    featurizers = {width: replace(boosting.features, width=width) for width in widths}

    def run_trial(
        params: tuple[int, int],
    ) -> tuple[SentimentModel, ErrorCounts, ErrorCounts]:
        width, depth = params
        trial_df = hashed.withColumn("buckets", F.col(f"buckets_{width}"))
        model = fit(
            filter_train_split(trial_df),
            replace(boosting, depth=depth, features=featurizers[width]),
        ).export(spark, "tuned")
        return model, *count_errors_by_split(
            trial_df.withColumn(
                "prediction", margin_to_sentiment(model.bucket_margin("buckets"))
            )
        )

    with Scratch(spark, "tuning") as scratch:
        tokenized = examples.withColumn(
            "tokens", with_pushdown_barrier(boosting.features.tokens("message"))
        )
        bucket_columns = {
            f"buckets_{width}": featurizer.hashed("tokens")
            for width, featurizer in featurizers.items()
        }
        hashed = scratch.store(tokenized.withColumns(bucket_columns).drop("tokens"))
        models, train_counts, validation_counts = zip(
            *fit_in_parallel(run_trial, grid, hashed)
        )
    best_index = min(range(len(grid)), key=lambda i: validation_counts[i].wrong)
    rows = [
        (
            *params,
            train.examples,
            validation.examples,
            train.error,
            validation.error,
            params == grid[best_index],
        )
        for params, train, validation in zip(grid, train_counts, validation_counts)
    ]
    schema = (
        "width int, depth int, train_examples bigint, validation_examples bigint, train_error double,"
        " validation_error double, chosen boolean"
    )
    return TuningResult(create_literal_df(spark, rows, schema), models[best_index])


def learning_curve(
    examples: DataFrame,
    percents: Sequence[int] = (10, 30, 100),
    boosting: Boosting = STANDARD_BOOSTING,
) -> DataFrame:
    """Return error rates of models fitted on nested random samples of the train split, with a fixed validation set."""
    spark = examples.sparkSession

    def run_trial(percent: int) -> tuple:
        is_sampled = uniform("post_id", "learning curve", boosting.seed) < percent / 100
        trial_df = hashed.filter((F.col("split") == VALIDATION) | is_sampled)
        if filter_train_split(trial_df).isEmpty():
            return percent, 0, trial_df.count(), None, None
        train, validation = count_errors_by_split(
            fit(filter_train_split(trial_df), boosting).predict_hashed(trial_df)
        )
        return (
            percent,
            train.examples,
            validation.examples,
            train.error,
            validation.error,
        )

    schema = (
        "train_percent int, train_examples bigint, validation_examples bigint, train_error double,"
        " validation_error double"
    )
    with Scratch(spark, "learning-curve") as scratch:
        hashed = scratch.store(hashed_examples(examples, boosting.features))
        return create_literal_df(
            spark, fit_in_parallel(run_trial, percents, hashed), schema
        )


def label_word_ablation(
    examples: DataFrame, boosting: Boosting = STANDARD_BOOSTING
) -> DataFrame:
    """Return validation errors for each combination of training and testing with and without label words."""
    spark = examples.sparkSession
    featurizers = {
        "removed": boosting.features,
        "kept": replace(boosting.features, label_words=()),
    }

    def run_trial(trained_on: str) -> list[tuple]:
        trial_df = hashed.withColumnRenamed(trained_on, "buckets")
        model = fit(
            filter_train_split(trial_df),
            replace(boosting, features=featurizers[trained_on]),
        )
        validation_df = hashed.filter(F.col("split") == VALIDATION)
        rows = []
        for tested_on in featurizers:
            _, validation = count_errors_by_split(
                model.predict_hashed(validation_df, tested_on)
            )
            rows.append(
                (
                    trained_on,
                    tested_on,
                    validation.examples,
                    validation.wrong,
                    validation.error,
                )
            )
        return rows

    with Scratch(spark, "ablation") as scratch:
        bucket_columns = [
            featurizer.buckets("message").alias(name)
            for name, featurizer in featurizers.items()
        ]
        hashed = scratch.store(
            examples.select("post_id", "label", "split", *bucket_columns)
        )
        results = fit_in_parallel(
            run_trial, list(featurizers), hashed.withColumnRenamed("kept", "buckets")
        )
    rows = [row for result in results for row in result]
    schema = "trained_on string, tested_on string, validation_examples bigint, wrong bigint, error double"
    return create_literal_df(spark, rows, schema)


def fit_in_parallel(
    run_trial: Callable[[Setting], Outcome],
    settings: Sequence[Setting],
    examples: DataFrame,
    disjoint: bool = False,
) -> list[Outcome]:
    """Run one trial per setting, with as much concurrency as memory allows.

    A fit is a long sequence of short jobs, and the cluster idles between them unless other fits are running. Trials
    on ``disjoint`` subsets together cache no more than one fit on all examples, so the memory limit doesn't apply.
    """
    spark = examples.sparkSession
    with ThreadPoolExecutor(
        _MAX_DISJOINT_FITS if disjoint else fits_at_once(examples)
    ) as pool:
        # Wrap each call separately so that threads don't share the same Spark local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_trial), setting)
            for setting in settings
        ]
        return [future.result() for future in futures]
