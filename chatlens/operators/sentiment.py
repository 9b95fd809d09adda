"""The sentiment model: boosted trees over hashed token counts."""

import hashlib
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.functions.columns import ColumnOrName, as_column, with_pushdown_barrier
from chatlens.functions.text import DEFAULT_FEATURIZER, Featurizer
from chatlens.functions.trees import (
    Tree,
    build_key_token_function,
    build_margin_function,
    get_split_buckets,
)

POSITIVE = 1.0
NEGATIVE = 0.0


def margin_to_sentiment(margin: ColumnOrName) -> Column:
    """Return 1.0 for a positive margin and 0.0 otherwise, preserving nulls."""
    return (as_column(margin) > 0).cast("double")


def count_positives() -> Column:
    return F.count_if(F.col("sentiment") == POSITIVE).alias("positives")


def count_negatives() -> Column:
    return F.count_if(F.col("sentiment") == NEGATIVE).alias("negatives")


@dataclass(frozen=True)
class SentimentModel:
    """A tree ensemble and the featurizer it was trained with.

    The scoring methods return column expressions that need no shuffle, so they work in both batch and
    streaming queries. Null input always produces null.
    """

    name: str
    trees: tuple[Tree, ...]
    features: Featurizer = DEFAULT_FEATURIZER

    def __post_init__(self) -> None:
        if not self.trees:
            raise ValueError(f"Model {self.name!r} has no trees.")
        if invalid_buckets := [
            b for b in get_split_buckets(self.trees) if not 0 <= b < self.features.width
        ]:
            raise ValueError(
                f"Model {self.name!r} of width {self.features.width} tests buckets {invalid_buckets}."
            )

    @property
    def fingerprint(self) -> str:
        """A short hash of the trees and featurizer, needed because names such as ``current`` are reused."""
        return hashlib.sha256(repr((self.trees, self.features)).encode()).hexdigest()[
            :16
        ]

    def margin(self, text: ColumnOrName) -> Column:
        """Compute the weighted sum of the trees' leaf values for the text."""
        return self.token_margin(self.features.tokens(text))

    def token_margin(self, tokens: ColumnOrName) -> Column:
        """Compute the margin for text that is already cleaned and tokenized."""
        return self.bucket_margin(self.features.hashed(tokens))

    def bucket_margin(self, buckets: ColumnOrName) -> Column:
        """Compute the margin for tokens that are already hashed."""
        return build_margin_function(self.trees, self.features.width)(buckets)

    def sentiment(self, text: ColumnOrName) -> Column:
        return margin_to_sentiment(self.margin(text))

    def staged_margins(self, text: ColumnOrName) -> Column:
        """Return an array of the cumulative margins after each boosting round."""
        return self.staged_bucket_margins(self.features.buckets(text))

    def staged_bucket_margins(self, buckets: ColumnOrName) -> Column:
        """Compute ``staged_margins`` for tokens that are already hashed."""
        return build_margin_function(self.trees, self.features.width, staged=True)(
            buckets
        )

    def vector_margin(self, counts: ColumnOrName) -> Column:
        """Compute the margin for a dense array with one count per bucket, or null if the size does not match."""
        counts = as_column(counts)
        split_buckets = F.from_json(
            F.lit(str(get_split_buckets(self.trees))), "array<int>"
        )
        buckets = F.when(F.array_size(counts) == self.features.width, split_buckets)
        bucket_counts = F.transform(buckets, lambda bucket: counts[bucket])
        return build_margin_function(self.trees, self.features.width)(
            buckets, bucket_counts
        )

    def explain(self, df: DataFrame, text: ColumnOrName = "message") -> DataFrame:
        """Add ``sentiment``, ``margin`` and ``key_token``, the token that contributes most to the prediction.

        ``margin_without`` is the margin with that token removed; ``decisive`` flags whether the class changes.
        """
        key_token = build_key_token_function(self.trees, self.features.width)(
            "tokens", self.features.hashed("tokens")
        )
        explained = df.withColumn(
            "tokens", with_pushdown_barrier(self.features.tokens(text))
        ).withColumn("key", key_token)
        sentiment = margin_to_sentiment("key.margin")
        is_decisive = F.coalesce(
            margin_to_sentiment("key.margin_without") != sentiment, F.lit(False)
        )
        return explained.select(
            *df.columns,
            sentiment.alias("sentiment"),
            "key.*",
            is_decisive.alias("decisive"),
        )

    def first_trees(self, num_trees: int) -> "SentimentModel":
        return replace(self, trees=self.trees[:num_trees])
