"""Read and write JSON language profiles: ``{"freq": {gram: count}, "n_words": [n1, n2, n3], "name": code}``.

In a DataFrame, profiles are rows of ``lang, gram, n, gram_count, total``. ``n`` is the n-gram length and
``total`` is the sum of the language's counts for that length.
"""

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.functions.columns import with_pushdown_barrier, total
from chatlens.operators.language import (
    MAX_LANGUAGES,
    LanguageDetector,
    check_profile_count,
)
from chatlens.sources.tables import SCHEMAS

PROFILE_SCHEMA = "freq map<string, bigint>, n_words array<bigint>, name string"
NGRAM_LENGTHS = (1, 2, 3)


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of profile files, or a ``.parquet`` table with one file's contents per ``body``.

    Raises ``ValueError`` if a file's ``n_words`` differ from the sums of its counts.
    """
    documents = _read_documents(spark, path)
    _validate_and_count_ngrams(documents)
    return _explode_ngrams(documents)


def load_detector(spark: SparkSession, path: str) -> LanguageDetector:
    """Build a detector from profiles (see ``read_profiles``), validating them and counting n-grams in one pass."""
    documents = _read_documents(spark, path)
    return LanguageDetector(
        _explode_ngrams(documents), _validate_and_count_ngrams(documents)
    )


def write_profiles(profiles: DataFrame, path: str) -> None:
    """Write one file per language, under ``lang=<code>``. Assumes pruning has bounded each profile's size."""
    totals = [
        total(F.when(F.length("gram") == length, F.col("gram_count")))
        for length in NGRAM_LENGTHS
    ]
    documents = profiles.groupBy("lang").agg(
        F.map_from_entries(
            F.sort_array(F.collect_list(F.struct("gram", "gram_count")))
        ).alias("freq"),
        F.array(*totals).alias("n_words"),
    )
    documents.withColumn("name", F.col("lang")).write.partitionBy("lang").json(path)


def export_profile_bodies(raw_profiles: DataFrame, path: str) -> None:
    """Write each row's ``body`` unchanged to a separate file."""
    raw_profiles.select("file_name", "body").write.partitionBy("file_name").text(path)


def _read_documents(spark: SparkSession, path: str) -> DataFrame:
    if not path.rstrip("/").endswith(".parquet"):
        return spark.read.json(
            path,
            PROFILE_SCHEMA,
            mode="FAILFAST",
            multiLine=True,
            recursiveFileLookup=True,
        )
    raw_profiles = spark.read.schema(SCHEMAS["language_profiles"]).parquet(path)
    parsed = F.from_json("body", PROFILE_SCHEMA, {"mode": "FAILFAST"})
    return raw_profiles.select(with_pushdown_barrier(parsed).alias("profile")).select(
        "profile.*"
    )


def _explode_ngrams(documents: DataFrame) -> DataFrame:
    ngrams = documents.select(
        "name", "n_words", F.explode("freq").alias("gram", "gram_count")
    )
    length = F.length("gram")
    return ngrams.select(
        F.col("name").alias("lang"),
        "gram",
        length.alias("n"),
        "gram_count",
        F.element_at("n_words", length).alias("total"),
    )


def _sum_ngram_counts(length: int) -> Column:
    counts = F.map_values(
        F.map_filter("freq", lambda ngram, _: F.length(ngram) == length)
    )
    return F.aggregate(counts, F.lit(0).cast("bigint"), lambda acc, count: acc + count)


def _validate_and_count_ngrams(documents: DataFrame) -> Counter[str]:
    """Validate each profile's totals and return the n-gram count per language, omitting languages with none."""
    totals = F.array(*map(_sum_ngram_counts, NGRAM_LENGTHS))
    summaries = documents.select(
        "name", "n_words", totals.alias("sums"), F.size("freq").alias("grams")
    )
    summaries = summaries.orderBy(*summaries.columns).take(MAX_LANGUAGES + 1)
    check_profile_count(len(summaries))
    profile_sizes = Counter()
    for name, n_words, actual_totals, num_ngrams in summaries:
        if name is None or n_words != actual_totals or None in actual_totals:
            raise ValueError(
                f"Profile {name!r} has n_words {n_words}; its counts sum to {actual_totals}."
            )
        profile_sizes[name] += num_ngrams
    return +profile_sizes
