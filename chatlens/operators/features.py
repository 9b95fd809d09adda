"""Feature vectors for MLlib."""

from collections.abc import Iterable

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.functions.columns import bind_once, with_pushdown_barrier
from chatlens.functions.numbers import parse_numbers
from chatlens.functions.text import DEFAULT_FEATURIZER, Featurizer
from chatlens.operators import corpus


class BucketCounter:
    """Builds sparse vectors in which entry k is the token count for hash bucket ``buckets[k]``."""

    def __init__(self, buckets: Iterable[int]):
        self.buckets = list(buckets)
        vocabulary = [str(bucket) for bucket in self.buckets]
        self._model = CountVectorizerModel.from_vocabulary(
            vocabulary, inputCol="_buckets", outputCol="features"
        )

    def add_features(self, df: DataFrame, token_buckets: Column) -> DataFrame:
        """Add a ``features`` vector built from the ``token_buckets`` array, which must not be null."""
        vectors = self._model.transform(
            df.withColumn("_buckets", token_buckets.cast("array<string>"))
        )
        # Keep only the vector size in MLlib's metadata. The attribute list would bloat every plan and file.
        return vectors.drop("_buckets").withMetadata(
            "features", {"ml_attr": {"num_attrs": len(self.buckets)}}
        )


def with_features(
    df: DataFrame, features: Featurizer = DEFAULT_FEATURIZER
) -> DataFrame:
    """Add ``features``, a sparse vector of token counts per hash bucket. ``message`` must not be null."""
    return BucketCounter(range(features.width)).add_features(
        df, features.buckets("message")
    )


def term_counts(vectors: DataFrame) -> DataFrame:
    """Explode each sparse ``features`` vector into one row per non-empty ``bucket``, with its ``term_count``."""
    sparse = F.unwrap_udt("features")
    entries = F.arrays_zip(sparse["indices"], sparse["values"].cast("array<bigint>"))
    return vectors.select("*", F.inline(entries).alias("bucket", "term_count")).drop(
        "features"
    )


def with_entries(lines: DataFrame) -> DataFrame:
    """Parse the text column ``numbers`` into ``entries``, which is null for invalid lines."""
    return lines.withColumn("entries", with_pushdown_barrier(parse_numbers("numbers")))


def build_previews(
    posts: DataFrame,
    max_examples: int = 5,
    max_rejects: int = 10,
    features: Featurizer = DEFAULT_FEATURIZER,
) -> DataFrame:
    """Preview the first examples (as tokens and ``bucket:count`` lists) and the first rejected rows by ``post_id``."""
    first_examples = corpus.examples(posts).orderBy("post_id").limit(max_examples)
    example_previews = first_examples.select(
        "post_id",
        "label",
        features.seen_text("message").alias("tokens"),
        bind_once(
            F.sort_array(features.buckets("message")), _format_bucket_counts
        ).alias("features"),
    )
    first_rejects = (
        corpus.get_rejected_rows(posts).orderBy("post_id").limit(max_rejects)
    )
    reject_previews = first_rejects.select(
        F.lit("reject").alias("kind"),
        "post_id",
        "label",
        F.col("reject_reason").alias("content"),
    )
    return reject_previews.unionByName(
        example_previews.unpivot(
            ["post_id", "label"], ["tokens", "features"], "kind", "content"
        )
    )


def _format_bucket_counts(ascending: Column) -> Column:
    """Run-length encode a sorted bucket array as a string such as ``632:1,681:2``."""
    start_indices = F.transform(
        ascending,
        lambda bucket, i: F.when(~bucket.eqNullSafe(F.get(ascending, i - 1)), i),
    )

    def format_runs(run_starts: Column) -> Column:
        def format_run(start: Column, run_index: Column) -> Column:
            end = F.coalesce(F.get(run_starts, run_index + 1), F.size(ascending))
            return F.concat_ws(":", ascending[start], end - start)

        return F.transform(run_starts, format_run)

    return F.array_join(bind_once(F.array_compact(start_indices), format_runs), ",")
