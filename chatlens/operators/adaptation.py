"""Adapt language profiles to unlabelled chat text by iterative self-training."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.functions.columns import with_pushdown_barrier
from chatlens.functions.words import words
from chatlens.operators import profiles
from chatlens.operators.language import UNKNOWN, LanguageDetector
from chatlens.operators.literals import create_literal_df
from chatlens.workspace import Scratch, materialize


class AdaptationResult(NamedTuple):
    profiles: DataFrame
    report: DataFrame


def adapt_profiles(
    messages: DataFrame, initial_profiles: DataFrame, steps: int = 3
) -> AdaptationResult:
    """Label the messages with the current profiles and rebuild the profiles from those labels, ``steps`` times.

    A language with no assigned messages keeps its profile. The report counts, per ``round_no`` and
    ``lang``, all messages and those whose label changed. Each round's labels are stored with the words,
    so each text is tokenized only once and goes through detection once per round.
    """
    spark = messages.sparkSession
    texts = messages.filter(F.col("message").isNotNull()).select(
        with_pushdown_barrier(words("message")).alias("words")
    )
    texts = texts.withColumn("lang", F.lit(None).cast("string"))
    current_profiles = initial_profiles
    report_rows = []
    with Scratch(spark, "adaptation") as scratch:
        for round_no in range(steps + 1):
            detector = LanguageDetector(current_profiles)
            texts = detector.label_words(
                texts.select("words", F.col("lang").alias("before")), "words"
            )
            if round_no < steps:
                texts = scratch.store(texts)
            lang_counts = (
                texts.groupBy("lang")
                .agg(F.count("*"), F.count_if(F.col("lang") != F.col("before")))
                .collect()
            )
            report_rows += [(round_no, *row) for row in lang_counts]
            if round_no < steps:
                ngram_counts = profiles.count_ngrams(
                    texts.filter(F.col("lang") != UNKNOWN), ["lang"], "words"
                )
                unused_langs = set(detector.languages) - {
                    row.lang for row in lang_counts
                }
                unchanged_profiles = current_profiles.filter(
                    F.col("lang").isin(unused_langs)
                )
                current_profiles = materialize(
                    profiles.build_profiles_from_counts(ngram_counts).unionByName(
                        unchanged_profiles
                    )
                )
    return AdaptationResult(
        current_profiles,
        create_literal_df(
            spark,
            report_rows,
            "round_no int, lang string, messages bigint, gained bigint",
        ),
    )
