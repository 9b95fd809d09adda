"""Evaluate language detection on labelled samples (``sample_id, lang, text``) and on chat messages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.columns import with_pushdown_barrier, total
from chatlens.functions.draws import SEED, uniform
from chatlens.functions.words import WORD, fold_scripts, words
from chatlens.operators import profiles
from chatlens.operators.language import UNKNOWN, LanguageDetector
from chatlens.operators.literals import create_literal_df
from chatlens.workspace import materialize


def confusion_matrix(samples: DataFrame, detector: LanguageDetector) -> DataFrame:
    """Count samples by true and detected language. On the diagonal, the shares are recall and precision."""
    detected = detector.label(
        samples.filter(F.col("lang").isNotNull()), "text", "detected_lang"
    )
    pair_counts = detected.groupBy(
        F.col("lang").alias("tagged_lang"), "detected_lang"
    ).agg(F.count("*").alias("samples"))
    return pair_counts.withColumns(
        {
            f"share_of_{axis}": F.col("samples")
            / F.sum("samples").over(Window.partitionBy(f"{axis}_lang"))
            for axis in ("tagged", "detected")
        }
    )


def accuracy_by_length(samples: DataFrame, detector: LanguageDetector) -> DataFrame:
    """Compute accuracy for languages with a profile, in word-count bins starting at 0, 1, 2, 4, 8, etc."""
    supported = profiles.tagged(samples).filter(F.col("lang").isin(detector.languages))
    detected = detector.label_words(
        supported.withColumn("words", with_pushdown_barrier(words("text"))).drop(
            "text"
        ),
        "words",
        "found",
    )
    # Bin by the highest set bit of the word count; using binary digits avoids logarithm rounding errors.
    binary_digits = F.bin(F.size("words"))
    length_bin = (
        F.when(binary_digits == "0", 0)
        .otherwise(F.pow(2, F.length(binary_digits) - 1))
        .cast("bigint")
    )
    counts = detected.groupBy(length_bin.alias("min_words")).agg(
        F.count("*").alias("samples"),
        F.count_if(F.col("found") == F.col("lang")).alias("correct"),
        F.count_if(F.col("found") == UNKNOWN).alias("undetected"),
    )
    return counts.withColumn("accuracy", F.col("correct") / F.col("samples"))


def cross_validate(samples: DataFrame, num_folds: int = 5) -> DataFrame:
    """Run k-fold cross-validation and return detection metrics for each labelled language.

    N-grams are counted once per fold, and each fold's counts are added to the profiles of all other folds.
    """
    with_folds = profiles.tagged(samples).withColumn(
        "fold", F.pmod("sample_id", F.lit(num_folds)).cast("int")
    )
    other_folds = F.array_remove(
        F.sequence(F.lit(0), F.lit(num_folds - 1)), F.col("fold")
    )
    ngram_counts = (
        profiles.count_ngrams(with_folds, ["fold", "lang"], words("text"))
        .withColumn("held_out", F.explode(other_folds))
        .groupBy("held_out", "lang", "gram")
        .agg(F.sum("gram_count").alias("gram_count"))
    )
    fold_profiles = materialize(
        profiles.build_profiles_from_counts(ngram_counts, ["held_out", "lang"])
    )

    detected, detected_lang = with_folds, F.lit(None)
    for fold in range(num_folds):
        detector = LanguageDetector(fold_profiles.filter(F.col("held_out") == fold))
        in_fold = F.col("fold") == fold
        detected = detector.label(
            detected, F.when(in_fold, F.col("text")), f"found_{fold}"
        )
        detected_lang = F.when(in_fold, F.col(f"found_{fold}")).otherwise(detected_lang)
    pair_counts = detected.groupBy("lang", detected_lang.alias("found")).count()

    # Count each pair once under its true language and once under its detected language.
    counts_by_role = pair_counts.select(
        "found", "count", F.posexplode(F.array("lang", "found")).alias("role", "lang")
    )
    is_true_lang = F.col("role") == 0

    def count_samples(condition: Column) -> Column:
        return total(F.when(condition, F.col("count")))

    report = (
        counts_by_role.groupBy("lang")
        .agg(
            count_samples(is_true_lang).alias("samples"),
            count_samples(is_true_lang & (F.col("found") == F.col("lang"))).alias(
                "correct"
            ),
            count_samples(is_true_lang & (F.col("found") == UNKNOWN)).alias(
                "undetected"
            ),
            count_samples(~is_true_lang).alias("claimed"),
        )
        .filter(F.col("samples") > 0)
    )
    return report.withColumn("recall", F.col("correct") / F.col("samples"))


def diagnose_unknown_languages(
    messages: DataFrame, detector: LanguageDetector
) -> DataFrame:
    """Count unknown-language messages by reason, and by first letter to identify scripts with no profile."""
    unknown = (
        detector.label(messages)
        .withColumn("lang", with_pushdown_barrier("lang"))
        .filter(F.col("lang") == UNKNOWN)
    )
    first_letter = F.substring(F.regexp_extract("message", WORD, 0), 1, 1)
    letter = F.col("letter")
    reason = (
        F.when(letter.isNull(), "no_text")
        .when(letter == "", "no_words")
        .otherwise("no_known_gram")
    )
    return (
        unknown.withColumn("letter", first_letter)
        .groupBy(
            reason.alias("reason"),
            F.coalesce(fold_scripts(letter), F.lit("")).alias("first_letter"),
        )
        .agg(F.count("*").alias("messages"), F.count_distinct("chat_id").alias("chats"))
    )


def estimate_language_shares(
    messages: DataFrame,
    detector: LanguageDetector,
    fraction: float = 0.1,
    seed: int = SEED,
) -> DataFrame:
    """Estimate language shares from a random sample of non-null messages, with a row for every profile.

    A single scan counts the population and draws the sample: unsampled rows are aggregated into one row,
    and detection runs once per distinct sampled text.
    """
    sampled_text = F.when(
        uniform("archive_id", "language sample", seed) < fraction, F.col("message")
    )
    text_counts = (
        messages.filter(F.col("message").isNotNull())
        .groupBy(sampled_text.alias("message"))
        .count()
    )
    labelled_counts = detector.label(text_counts).select(
        "lang",
        "count",
        F.when(F.col("message").isNotNull(), F.col("count")).alias("sampled"),
    )
    all_languages = create_literal_df(
        messages.sparkSession,
        [(lang,) for lang in (*detector.languages, UNKNOWN)],
        "lang string",
    )
    per_language = (
        labelled_counts.unionByName(all_languages, allowMissingColumns=True)
        .groupBy("lang")
        .agg(total("count").alias("count"), total("sampled").alias("sampled"))
    )
    totals = per_language.agg(
        F.sum("count").alias("population"),
        F.sum("sampled").alias("sample_size"),
        F.collect_list(F.struct("lang", "sampled")).alias("languages"),
    )
    return totals.select("*", F.inline("languages")).select(
        "lang",
        "population",
        "sample_size",
        "sampled",
        F.try_divide("sampled", "sample_size").alias("share"),
    )
