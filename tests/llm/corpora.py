"""Helpers for building small test corpora. All text is synthetic, generated from random syllables."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.operators.literals import create_literal_df

# Column names that the operators also use, for detecting name collisions.
CONFLICTING_COLUMNS = (
    "doc row spans content kept version digest place class_id prediction score strength item items shard token_ids"
    " fingerprints payload original n"
).split()
SYLLABLES = "ka lo mi ren tu sha vek ob dri nu é ña".split()


class TextGenerator:
    """Seeded random text generator."""

    def __init__(self, seed: int, syllables: list[str] = SYLLABLES):
        self.random = random.Random(seed)
        self.syllables = syllables

    def prose(self, n_words: int) -> str:
        return " ".join(
            "".join(self.random.choices(self.syllables, k=self.random.randint(2, 4)))
            for _ in range(n_words)
        )

    def edited(self, text: str, positions: Iterable[int]) -> str:
        """Replace the words at the given positions with new random words."""
        words = text.split()
        for position in positions:
            words[position] = f"{self.prose(1)}{self.random.randrange(10**6)}"
        return " ".join(words)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def documents(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns whose names collide with those the operators use."""
    return add_conflicting_columns(
        create_literal_df(spark, rows, schema).repartition(3)
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
