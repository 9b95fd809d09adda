"""Language detection by naive Bayes over character n-grams (Dunning, 1994).

An n-gram with relative frequency p in a language's profile has weight ``1e6 * ln(1 + p / 0.00005)``, rounded
to an integer, and a text's score is the sum of its n-gram weights. This ranks languages like the smoothed
log-likelihood, but unseen n-grams contribute zero and scores don't depend on summation order.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.functions.columns import ColumnOrName, with_pushdown_barrier
from chatlens.functions.gram_weights import encode_gram, build_gram_scorer
from chatlens.functions.words import words
from chatlens.operators.joins import broadcast_limit
from chatlens.workspace import store

UNKNOWN = "unknown"
WEIGHT_SCALE = 1_000_000
SMOOTHING = 0.00005
# Sanity limit: more profiles than there are languages means the tags are not language codes.
MAX_LANGUAGES = 10_000
# Size of a weight row, excluding the language name.
_WEIGHT_ROW_BYTES = 16
_WEIGHTS_PER_READ = 1024 * 1024


def check_profile_count(count: int) -> None:
    if count > MAX_LANGUAGES:
        raise ValueError(
            f"Found more than {MAX_LANGUAGES:,} language profiles; check the tags."
        )


def gram_weights(profiles: DataFrame) -> DataFrame:
    """Return ``lang, code, weight``, excluding n-grams that can't occur in a word, such as a single space."""
    frequency = F.col("gram_count") / F.col("total")
    weight = F.floor(WEIGHT_SCALE * F.log(1 + frequency / SMOOTHING) + 0.5).cast("int")
    valid_ngrams = profiles.filter(F.col("gram").rlike(r"\A ?[^ \x00]+ ?\z"))
    return valid_ngrams.select(
        "lang", encode_gram("gram").alias("code"), weight.alias("weight")
    )


def _broadcast_weights(weights: DataFrame) -> Callable[[], Iterable[pa.RecordBatch]]:
    broadcast_batches = weights.sparkSession.sparkContext.broadcast(
        weights.toArrow().sort_by("lang").to_batches()
    )
    return lambda: broadcast_batches.value


def _store_weights(weights: DataFrame) -> Callable[[], Iterable[pa.RecordBatch]]:
    uris = store(
        weights.hint("rebalance", "lang").sortWithinPartitions("lang")
    ).inputFiles()

    def read_batches() -> Iterator[pa.RecordBatch]:
        for file_system, path in map(FileSystem.from_uri, uris):
            with pq.ParquetFile(path, filesystem=file_system) as file:
                yield from file.iter_batches(_WEIGHTS_PER_READ, use_threads=False)

    return read_batches


class LanguageDetector:
    """Loads language profiles once and labels any number of batch or streaming DataFrames with them.

    Detection is a stateless map with no shuffle, regardless of profile size. Profiles within the broadcast
    threshold are broadcast to the executors. Larger ones are written once to shared storage, from which
    tasks read them in batches.
    """

    def __init__(
        self, profiles: DataFrame, profile_sizes: Mapping[str, int] | None = None
    ):
        """``profile_sizes`` maps each language to its number of n-grams. It is computed if not provided."""
        if profile_sizes is None:
            profile_sizes = dict(
                profiles.groupBy("lang").count().take(MAX_LANGUAGES + 1)
            )
        check_profile_count(len(profile_sizes))
        self.languages = sorted(profile_sizes)
        size_bytes = sum(
            num_ngrams * (len(lang.encode()) + _WEIGHT_ROW_BYTES)
            for lang, num_ngrams in profile_sizes.items()
        )
        distribute_weights = (
            _broadcast_weights
            if size_bytes <= broadcast_limit(profiles)
            else _store_weights
        )
        self._scorer = build_gram_scorer(
            distribute_weights(gram_weights(profiles)), self.languages
        )

    def names(self) -> Column:
        """Return the language names as an array column, in code-point order."""
        return F.from_json(F.lit(json.dumps(self.languages)), "array<string>")

    def label(
        self, df: DataFrame, text: ColumnOrName = "message", output_column: str = "lang"
    ) -> DataFrame:
        """Add the top-scoring language, or ``unknown`` if no n-gram is known. Ties go to the name that sorts first."""
        return self.label_words(df, words(text), output_column)

    def label_words(
        self, df: DataFrame, tokens: ColumnOrName, output_column: str = "lang"
    ) -> DataFrame:
        """Like ``label``, but for text that is already tokenized into words."""
        return df.withColumn(
            output_column,
            F.coalesce(self._scorer.best_language(tokens), F.lit(UNKNOWN)),
        )

    def with_scores(self, df: DataFrame, tokens: ColumnOrName) -> DataFrame:
        """Add ``scores``, one per language in the order of ``names``, or null if no n-gram is known."""
        return df.withColumn(
            "scores", with_pushdown_barrier(self._scorer.scores(tokens))
        )

    def candidates(
        self,
        df: DataFrame,
        text: ColumnOrName = "message",
        min_probability: float = 0.1,
    ) -> DataFrame:
        """Return one row per input row and candidate ``lang``, with its 1-based rank (``place``) and ``probability``."""
        scored = self.with_scores(df, words(text)).filter(F.col("scores").isNotNull())
        # Numerically stable softmax: subtract the maximum score so that long texts can't overflow.
        odds = F.transform(
            "scores", lambda score: F.exp((score - F.col("best")) / WEIGHT_SCALE)
        )
        with_odds = scored.withColumn(
            "best", with_pushdown_barrier(F.array_max("scores"))
        ).withColumn("odds", with_pushdown_barrier(odds))
        with_total_odds = with_odds.withColumn(
            "all_odds",
            with_pushdown_barrier(
                F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x)
            ),
        )
        candidates_df = (
            with_total_odds.select("*", F.posexplode("odds").alias("at", "own_odds"))
            .withColumn("probability", F.col("own_odds") / F.col("all_odds"))
            .filter(F.col("probability") >= min_probability)
        )
        lang_index = F.col("at")
        lang_score = F.col("scores")[lang_index]
        higher_ranked = F.filter(
            "scores",
            lambda score, i: (score > lang_score)
            | ((score == lang_score) & (i < lang_index)),
        )
        return candidates_df.select(
            *df.columns,
            self.names()[lang_index].alias("lang"),
            (F.size(higher_ranked) + 1).alias("place"),
            "probability",
        )
