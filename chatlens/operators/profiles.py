"""Count character n-grams and build language profiles from the counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.columns import ColumnOrName, total
from chatlens.functions.words import fold_scripts, words
from chatlens.operators.joins import lookup_join
from chatlens.workspace import materialize

# A profile keeps n-grams that occur at least once per this many letters of its language. A word of k
# letters has 3k + 1 n-grams, so profile size is bounded by four times this value.
LETTERS_PER_MIN_NGRAM_COUNT = 10_000


def count_ngrams(
    df: DataFrame, keys: Sequence[str], words_col: ColumnOrName
) -> DataFrame:
    """Count n-grams of 1 to 3 code points in script-folded, space-padded words, as ``gram, gram_count`` per key.

    Words are aggregated first, so n-grams are extracted only once per distinct word and key.
    """
    word_counts = (
        df.select(*keys, F.explode(words_col).alias("word"))
        .groupBy(*keys, "word")
        .count()
    )
    padded = word_counts.withColumn(
        "letters", F.split(F.concat(F.lit(" "), fold_scripts("word"), F.lit(" ")), "")
    )
    positions = padded.select("*", F.posexplode_outer("letters").alias("at", "letter"))
    second, third = (F.get("letters", F.col("at") + offset) for offset in (1, 2))
    ngram_array = F.array(
        "letter", F.concat("letter", second), F.concat("letter", second, third)
    )
    ngrams = positions.select(
        *keys, "count", F.explode(ngram_array).alias("gram")
    ).filter(F.col("gram") != " ")
    return ngrams.groupBy(*keys, "gram").agg(F.sum("count").alias("gram_count"))


def tagged(samples: DataFrame) -> DataFrame:
    """Return the samples with non-null ``lang`` and ``text``."""
    return samples.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())


def count_ngrams_by_language(samples: DataFrame) -> DataFrame:
    """Return unpruned n-gram counts per language from ``lang, text`` samples."""
    return count_ngrams(tagged(samples), ["lang"], words("text"))


def flag_frequent_ngrams(
    counts: DataFrame, profile_keys: Sequence[str] = ("lang",)
) -> DataFrame:
    """Add a ``frequent`` flag for n-grams that meet their profile's minimum frequency.

    Letter totals are joined in because a window would shuffle all of a language's unpruned n-grams to one task.
    """
    unigram_count = F.when(F.length("gram") == 1, F.col("gram_count"))
    keyed_counts = materialize(counts).withColumn("profile", F.struct(*profile_keys))
    letter_totals = keyed_counts.groupBy("profile").agg(
        total(unigram_count).alias("letters")
    )
    is_frequent = F.col("gram_count") * LETTERS_PER_MIN_NGRAM_COUNT >= F.col("letters")
    return lookup_join(keyed_counts, letter_totals, "profile", F.col("gram")).select(
        *counts.columns, is_frequent.alias("frequent")
    )


def add_ngram_totals(
    pruned_counts: DataFrame, profile_keys: Sequence[str] = ("lang",)
) -> DataFrame:
    """Add ``n`` (n-gram length) and ``total`` (the profile's count for that length) to pruned n-gram counts."""
    length_window = Window.partitionBy(*profile_keys, "n")
    return pruned_counts.withColumn("n", F.length("gram")).withColumn(
        "total", F.sum("gram_count").over(length_window)
    )


def build_profiles_from_counts(
    counts: DataFrame, profile_keys: Sequence[str] = ("lang",)
) -> DataFrame:
    """Prune infrequent n-grams from raw counts and compute totals over the remainder."""
    pruned_counts = flag_frequent_ngrams(counts, profile_keys).filter("frequent")
    return add_ngram_totals(pruned_counts, profile_keys).select(
        *profile_keys, "gram", "n", "gram_count", "total"
    )


def build_profiles(samples: DataFrame) -> DataFrame:
    """Build one profile per language from ``lang, text`` samples."""
    return build_profiles_from_counts(count_ngrams_by_language(samples))
