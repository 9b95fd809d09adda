"""Language profiles updated incrementally from batches of labelled samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.functions.columns import total
from chatlens.operators import profiles
from chatlens.stores.loads import DELETED_COLUMN, KeyedTable


class ProfileStore:
    """A table of language profiles, seeded with ``initial_profiles`` when first created."""

    def __init__(self, spark: SparkSession, path: str, initial_profiles: DataFrame):
        schema = "lang string, gram string, gram_count bigint"
        self._table = KeyedTable(
            spark, path, schema, ["lang", "gram"], bucket_by=["lang"]
        )
        self._table.upsert("initial", initial_profiles)

    def read(self) -> DataFrame:
        return profiles.add_ngram_totals(self._table.read())

    def add_samples(self, batch_id: str, samples: DataFrame) -> None:
        """Merge n-gram counts and prune rare n-grams in the affected languages. Idempotent per ``batch_id``."""
        self._table.merge(
            f"samples-{batch_id}",
            profiles.count_ngrams_by_language(samples),
            self._changes,
        )

    @staticmethod
    def _changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        combined = existing.withColumn("old_count", F.col("gram_count")).unionByName(
            incoming, allowMissingColumns=True
        )
        merged = combined.groupBy("lang", "gram").agg(
            F.sum("gram_count").alias("gram_count"),
            total("old_count").alias("old_count"),
        )
        is_frequent = F.col("frequent")
        old_count = F.col("old_count")
        has_changed = F.when(is_frequent, F.col("gram_count") != old_count).otherwise(
            old_count > 0
        )
        return (
            profiles.flag_frequent_ngrams(merged)
            .filter(has_changed)
            .withColumn(DELETED_COLUMN, ~is_frequent)
        )
