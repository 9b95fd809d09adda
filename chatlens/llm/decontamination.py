"""Detect benchmark contamination using size-partitioned MinHash containment search (Zhu et al., 2016).

MinHash estimates Jaccard similarity, which for a fixed containment depends on the sizes of both sets and
approaches zero when one is much larger. To control both sizes, documents are split into fixed-size blocks of
shingles, and items are partitioned by shingle count. For each partition, the containment threshold gives a lower
bound on the probability that an item and one of a document's blocks share a min-hash, which determines how many
min-hashes to index. Any shared min-hash yields a candidate pair, whose containment is then computed exactly.

Only built-in Spark expressions are used; no Python runs on the executors.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.functions.columns import bind_once, with_pushdown_barrier
from chatlens.llm.spans import doc_key
from chatlens.operators.joins import broadcast_if_small
from chatlens.workspace import Scratch, store

_WORD = r"[\p{L}\p{M}\p{N}]+"
_MAX_BLOCK_SHINGLES = 32


@dataclass(frozen=True)
class ContainmentConfig:
    """Containment search settings.

    ``threshold`` is the minimum fraction of an item's distinct shingles that a document must contain.
    ``miss_rate`` bounds the false negative probability for a pair exactly at the threshold, regardless of where
    its shingles occur. An item quoted contiguously is far less likely to be missed.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-4

    def __post_init__(self) -> None:
        if not (
            self.shingle_words > 0
            and 0 < self.threshold <= 1
            and 0 < self.miss_rate < 1
        ):
            raise ValueError(f"Settings out of range: {self}")

    def min_hashes(self, item_shingles: int, block_shingles: int) -> int:
        """Return the number of min-hashes to index for items with at least ``item_shingles`` shingles.

        An item's minimum-hash shingle occurs in the document with probability ``threshold``. If it does, it is
        also its block's minimum unless another shingle in the block hashes lower than all of the item's.
        """
        collision_prob = (
            self.threshold * item_shingles / (item_shingles + block_shingles)
        )
        return math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Find (document, item) pairs where the document contains an item from ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``item_id``, ``item_shingles``, ``shared_shingles`` and their ratio ``containment``.
    Words are lowercased runs of letters and digits. Null, empty and wordless texts match nothing. A text shorter
    than a shingle counts as one shingle, so such an item matches only documents with the same word sequence.
    Null IDs are preserved, duplicate rows are reported once, and rows with the same ID but different text are
    evaluated separately.
    """
    return _find_contained_items(documents, benchmark, config).select(
        "doc.doc_id", "item.item_id", "item_shingles", "shared_shingles", "containment"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all input columns."""
    keyed_df = documents.select(doc_key().alias("doc"), F.struct("*").alias("row"))
    return keyed_df.join(
        _find_contained_items(documents, benchmark, config).select("doc"), "doc", "anti"
    ).select("row.*")


def _find_contained_items(
    documents: DataFrame, benchmark: DataFrame, config: ContainmentConfig
) -> DataFrame:
    texts = documents.select(doc_key().alias("doc"), "text")
    distinct_shingles = F.array_distinct(
        _map_shingles(config, lambda words: F.array_join(words, " "))
    )
    with Scratch(documents.sparkSession, "decontamination") as scratch:
        items = scratch.store(
            benchmark.select("item_id", "text")
            .distinct()
            .select(
                F.struct("item_id", F.hash("text").alias("version")).alias("item"),
                distinct_shingles.alias("wanted"),
                _map_shingles(config, F.xxhash64).alias("hashes"),
            )
            .filter(F.size("wanted") > 0)
        )
        candidates = scratch.store(_find_candidates(texts, items, config))
        return store(
            texts.join(candidates, "doc")
            .select(
                "doc", "items", with_pushdown_barrier(distinct_shingles).alias("held")
            )
            .select("doc", "held", F.explode("items").alias("item"))
            .join(broadcast_if_small(items.select("item", "wanted")), "item")
            .select(
                "doc",
                "item",
                F.size("wanted").alias("item_shingles"),
                with_pushdown_barrier(
                    F.size(F.array_intersect("held", "wanted"))
                ).alias("shared_shingles"),
            )
            .withColumn(
                "containment", F.col("shared_shingles") / F.col("item_shingles")
            )
            .filter(F.col("containment") >= config.threshold)
            .distinct()
        )


def _map_shingles(
    config: ContainmentConfig, encode: Callable[[Column], Column]
) -> Column:
    """Apply ``encode`` to the word array of each shingle in ``text``, preserving order."""

    def build_shingles(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - config.shingle_words + 1, F.lit(1))
        )
        shingles = F.transform(
            starts, lambda start: encode(F.slice(words, start, config.shingle_words))
        )
        return F.when(F.size(words) > 0, shingles).otherwise(F.array())

    return bind_once(
        F.regexp_extract_all(F.lower("text"), F.lit(_WORD), 0), build_shingles
    )


def _find_candidates(
    texts: DataFrame, items: DataFrame, config: ContainmentConfig
) -> DataFrame:
    """Return each ``doc`` that shares a min-hash with any item, along with the matching ``items``."""
    # Partition p contains items with 2^p to 2^(p+1) - 1 shingles, so there are at most 31 partitions.
    items = items.withColumn("partition", F.length(F.bin(F.size("wanted"))) - 1)
    min_partition = items.agg(F.min("partition")).first()[0] or 0
    block_shingles = min(4 << min_partition, _MAX_BLOCK_SHINGLES)
    signature_lengths = [
        config.min_hashes(1 << partition, block_shingles) for partition in range(31)
    ]

    hash_seeds = F.sequence(F.lit(1), F.lit(signature_lengths)[F.col("partition")])
    index = items.withColumn("function", F.explode(hash_seeds)).select(
        "item",
        F.array_min(F.transform("hashes", lambda x: F.xxhash64("function", x))).alias(
            "min_hash"
        ),
    )
    signatures = _compute_block_signatures(
        texts, config, block_shingles, signature_lengths[min_partition]
    )
    matches = signatures.join(broadcast_if_small(index), "min_hash")
    return matches.groupBy("doc").agg(F.collect_set("item").alias("items"))


def _compute_block_signatures(
    texts: DataFrame, config: ContainmentConfig, block_shingles: int, length: int
) -> DataFrame:
    """Return one (``doc``, ``min_hash``) row per block for each of ``length`` hash functions.

    A block's shingles are expanded into columns because ``least`` supports code generation, whereas array
    lambdas are interpreted. The final block is padded with its last shingle.
    """
    hashed_df = texts.select(
        "doc", with_pushdown_barrier(_map_shingles(config, F.xxhash64)).alias("hashes")
    ).filter(F.size("hashes") > 0)
    starts = F.sequence(
        F.lit(0), F.greatest(F.size("hashes") - 1, F.lit(0)), F.lit(block_shingles)
    )
    last_index = F.size("hashes") - 1
    shingle_cols = {
        f"shingle_{n}": F.get("hashes", F.least(F.col("start") + n, last_index))
        for n in range(block_shingles)
    }
    return (
        hashed_df.withColumn("start", F.explode(starts))
        .select("doc", *(column.alias(name) for name, column in shingle_cols.items()))
        .withColumn("function", F.explode(F.lit(list(range(1, length + 1)))))
        .select(
            "doc",
            F.least(*(F.xxhash64("function", name) for name in shingle_cols)).alias(
                "min_hash"
            ),
        )
    )
