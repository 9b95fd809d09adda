"""Near-duplicate document clustering using DartMinHash signatures and locality-sensitive hashing (LSH).

Two documents share an edge if the weighted Jaccard similarity of their shingle counts meets the threshold. Each
cluster is a connected component of the resulting graph.

1. Compute all signatures in one scan. Deduplicate exact copies, passing only the lowest ID to later steps.
2. Assign documents that match on a full signature band to the same bucket.
3. Compute exact similarities for each bucket within a single task, emitting only a spanning forest of its edges.
4. Split buckets too large for one task into blocks, and replicate the bucket's most central document to each block.
   This connects a large group of near duplicates in linear time. Documents still outside the centre's cluster are
   then compared against the other blocks, provided they share enough shingles with other clusters to form an edge.

The result matches an all-pairs comparison within each bucket, without materialising the candidate pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens.llm.arrays import (
    SLICE_BYTES,
    expand_segments,
    build_list_array,
    mix64,
    find_run_offsets,
    slice_by_text_size,
    rebatch_by_group,
)
from chatlens.llm.components import connected_components
from chatlens.llm.dart_minhash import compute_signatures
from chatlens.llm.words import SHINGLE_WORDS, WeightedSets, count_shingles
from chatlens.operators.joins import prepare_semi_join_keys
from chatlens.operators.ordering import get_shuffle_partitions
from chatlens.workspace import Scratch, store

# Maximum cells per chunk of the document-by-shingle matrix when accumulating overlaps.
_CHUNK_CELLS = 2 * 1024 * 1024
# Floating-point tolerance, so a similarity exactly at the threshold passes regardless of rounding.
_EPSILON = 1e-9


@dataclass(frozen=True)
class NearDedupConfig:
    """Deduplication settings. LSH misses a pair of similarity ``s`` with probability ``(1 - s ** band_rows) ** bands``.

    With the defaults, that is 5e-5 at the threshold and 2e-10 at 0.9. A block holds about ``block_documents``
    documents or ``block_bytes`` of text; these two limits bound task memory and don't affect the result.
    """

    shingle_words: int = SHINGLE_WORDS
    threshold: float = 0.8
    bands: int = 25
    band_rows: int = 5
    block_documents: int = 512
    block_bytes: int = 2 * 1024 * 1024

    def __post_init__(self) -> None:
        if min(vars(self).values()) <= 0 or self.threshold > 1:
            raise ValueError(f"Settings out of range: {self}")


def find_duplicate_clusters(
    documents: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` with ``class_id``, the lowest ID in its transitive cluster of duplicates.

    Text is lowercased and split on whitespace, and a text shorter than a shingle counts as one shingle, so null,
    empty and blank texts form one cluster. Rows with the same ID are treated as one document, which can match on
    any of its texts. Rows with a null ID can't be referenced and are excluded.
    """
    texts = documents.select(
        F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")
    )
    texts = texts.filter(F.col("doc_id").isNotNull())
    with Scratch(documents.sparkSession, "near-dedup") as scratch:
        hashed = scratch.store(_compute_lsh_buckets(texts, config))
        unique_docs = scratch.store(
            hashed.groupBy("digest").agg(
                *(F.min(name).alias(name) for name in ("doc_id", "load", "buckets"))
            )
        )
        exact_edges = hashed.join(
            unique_docs.select("digest", F.col("doc_id").alias("a")), "digest"
        )
        exact_edges = exact_edges.select("a", F.col("doc_id").alias("b")).filter(
            "a <> b"
        )

        members = scratch.store(_get_bucket_members(unique_docs))
        candidates = prepare_semi_join_keys(members.select("doc_id").distinct())
        texts = scratch.store(texts.join(candidates, "doc_id", "semi").distinct())
        oversized = members.filter("blocks > 1")
        assignments = members.select(
            "doc_id", "bucket", _assign_block("blocks").alias("block")
        )
        if has_oversized := not oversized.isEmpty():
            centres = scratch.store(_find_bucket_centres(oversized))
            replicas = (
                oversized.select("bucket", _assign_block("blocks").alias("block"))
                .distinct()
                .join(centres, "bucket")
            )
            assignments = assignments.unionByName(replicas)
        clusters = connected_components(
            scratch.store(_compare(assignments, texts, config).union(exact_edges)),
            scratch,
        )
        if has_oversized:
            assignments = _assign_block_pairs(
                oversized, centres, clusters, texts, config, scratch
            )
            clusters = _merge_clusters(
                clusters, _compare(assignments, texts, config), scratch
            )
        return store(_with_cluster_id(hashed.select("doc_id").distinct(), clusters))


def drop_near_duplicates(
    documents: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep the row with the lowest ID in each cluster from ``find_duplicate_clusters``, preserving all columns.

    If several rows have that ID, keep the one whose text sorts last. All rows with a null ID are kept.
    """
    rows = documents.select("doc_id", F.struct("*").alias("row"))
    canonical_ids = find_duplicate_clusters(documents, config).filter(
        "doc_id = class_id"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("row.text"))
    )
    deduplicated = (
        rows.join(canonical_ids, "doc_id", "semi")
        .withColumn("place", row_number)
        .filter("place = 1")
    )
    return deduplicated.select("row.*").union(
        documents.filter(F.col("doc_id").isNull())
    )


def _compute_lsh_buckets(texts: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Compute each row's text ``digest``, ``load`` (fraction of a block's capacity) and LSH ``buckets``."""

    def hash_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_text_size(
                batch["text"], 2 * SLICE_BYTES, row_bytes=4096
            ):
                rows = batch[chunk]
                signatures = compute_signatures(
                    count_shingles(rows["text"], config.shingle_words),
                    config.bands * config.band_rows,
                )
                buckets = np.tile(np.arange(config.bands, dtype=np.uint64), len(rows))
                for band_row in (
                    signatures.view(np.uint64).reshape(-1, config.band_rows).T
                ):
                    buckets = mix64(buckets + band_row)
                bucket_lists = build_list_array(
                    buckets.view(np.int64), np.arange(len(rows) + 1) * config.bands
                )
                yield rows.drop_columns(["text"]).append_column("buckets", bucket_lists)

    load = F.least(
        F.greatest(
            F.octet_length("text") / config.block_bytes,
            F.lit(1 / config.block_documents),
        ),
        F.lit(0.5),
    )
    prepared = texts.select(
        "doc_id",
        F.unhex(F.sha2("text", 256)).alias("digest"),
        load.alias("load"),
        "text",
    )
    return prepared.mapInArrow(
        hash_bands, "doc_id bigint, digest binary, load double, buckets array<bigint>"
    )


def _get_bucket_members(unique_docs: DataFrame) -> DataFrame:
    """Return the members of buckets with more than one document, deduplicating buckets with identical members."""
    entries = unique_docs.select("doc_id", "load", F.explode("buckets").alias("bucket"))
    member_aggs = [
        F.count("*").alias("size"),
        F.min("doc_id").alias("least"),
        F.bit_xor(F.xxhash64("doc_id")).alias("ids"),
    ]
    buckets = (
        entries.groupBy("bucket")
        .agg(*member_aggs, F.ceil(F.sum("load")).alias("blocks"))
        .filter("size > 1")
        .groupBy("size", "least", "ids")
        .agg(F.min("bucket").alias("bucket"), F.max("blocks").alias("blocks"))
    )
    return entries.join(buckets.select("bucket", "size", "blocks"), "bucket")


def _assign_block(count_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id", "bucket"), F.col(count_col))


def _find_bucket_centres(members: DataFrame) -> DataFrame:
    """Pick each bucket's member with the most LSH collisions across buckets, as it is likely the original document."""
    collision_counts = members.groupBy("doc_id").agg(F.sum("size").alias("company"))
    centre_id = F.max_by("doc_id", F.struct("company", "doc_id"))
    return (
        members.join(collision_counts, "doc_id")
        .groupBy("bucket")
        .agg(centre_id.alias("doc_id"))
    )


def _with_cluster_id(
    df: DataFrame, clusters: DataFrame, id_col: str = "doc_id", name: str = "class_id"
) -> DataFrame:
    joined = df.join(clusters.toDF(id_col, name), id_col, "left")
    return joined.withColumn(name, F.coalesce(name, id_col))


def _merge_clusters(
    clusters: DataFrame, edges: DataFrame, scratch: Scratch
) -> DataFrame:
    """Update the connected components with additional edges."""
    cross_edges = _with_cluster_id(
        _with_cluster_id(edges, clusters, "a", "x"), clusters, "b", "y"
    ).filter("x <> y")
    merges = connected_components(
        scratch.store(cross_edges.select("x", "y").distinct().toDF("a", "b")), scratch
    )
    relabelled = _with_cluster_id(clusters, merges, "component", "merged").select(
        "node", "merged"
    )
    return merges.union(relabelled).distinct()


def _assign_block_pairs(
    oversized: DataFrame,
    centres: DataFrame,
    clusters: DataFrame,
    texts: DataFrame,
    config: NearDedupConfig,
    scratch: Scratch,
) -> DataFrame:
    """Within each bucket, pair every block of documents outside the centre's cluster with every block of members."""
    labelled = _with_cluster_id(texts.join(oversized, "doc_id", "semi"), clusters)
    main_clusters = _with_cluster_id(centres, clusters, name="main_class").drop(
        "doc_id"
    )
    members = oversized.join(
        _filter_linkable_documents(labelled, config, scratch), "doc_id"
    ).join(main_clusters, "bucket")
    members = scratch.store(
        members.withColumn("outside", F.col("class_id") != F.col("main_class"))
    )
    grid_sizes = members.groupBy("bucket").agg(
        F.ceil(F.sum(F.when(F.col("outside"), F.col("load")))).alias("rows"),
        F.ceil(F.sum("load")).alias("columns"),
    )
    members = members.join(scratch.store(grid_sizes.filter("rows > 0")), "bucket")

    def explode_blocks(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    unmatched = (
        members.filter("outside")
        .withColumn("row", _assign_block("rows"))
        .withColumn("column", explode_blocks("columns"))
    )
    all_members = members.withColumn("row", explode_blocks("rows")).withColumn(
        "column", _assign_block("columns")
    )
    block = F.col("row") * F.col("columns") + F.col("column")
    return (
        unmatched.union(all_members)
        .select("doc_id", "bucket", block.alias("block"))
        .distinct()
    )


def _filter_linkable_documents(
    labelled: DataFrame, config: NearDedupConfig, scratch: Scratch
) -> DataFrame:
    """Keep documents whose fraction of shingle weight shared with other clusters meets the threshold.

    Only these can match a document in another cluster. This prunes documents that merely share some boilerplate.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_text_size(batch["text"]):
                bags = count_shingles(batch["text"][chunk], config.shingle_words)
                rows = (
                    batch[chunk]
                    .drop_columns(["text"])
                    .take(expand_segments(np.diff(bags.bounds))[0])
                )
                rows = rows.append_column(
                    "shingle", pa.array(bags.elements.view(np.int64))
                )
                yield rows.append_column("weight", pa.array(bags.weights))

    shingles = scratch.store(
        labelled.select(
            "doc_id", "class_id", F.hash("text").alias("version"), "text"
        ).mapInArrow(
            explode_shingles,
            "doc_id bigint, class_id bigint, version int, shingle bigint, weight bigint",
        )
    )
    is_shared = (F.min("class_id") < F.max("class_id")).alias("shared")
    shared_shingles = scratch.store(
        shingles.groupBy("shingle").agg(is_shared).filter("shared")
    )
    flagged = shingles.join(shared_shingles, "shingle", "left")
    shared_fraction = F.sum(F.when(F.col("shared"), F.col("weight"))) / F.sum("weight")
    fractions = flagged.groupBy("doc_id", "class_id", "version").agg(
        shared_fraction.alias("share")
    )
    return fractions.filter(F.col("share") >= config.threshold - _EPSILON).select(
        "doc_id", "class_id"
    )


def _compare(
    assignments: DataFrame, texts: DataFrame, config: NearDedupConfig
) -> DataFrame:
    """Return edges (``a``, ``b``) that preserve the connected components of each block's similarity graph."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_group(batches, "block", "text"):
            bags = count_shingles(rows["text"], config.shingle_words)
            ids = rows["doc_id"].to_numpy()
            root_ids = ids.copy()
            for start, stop in pairwise(find_run_offsets(rows["block"].to_numpy())):
                adjacency = (
                    compute_similarity_matrix(bags, start, stop)
                    >= config.threshold - _EPSILON
                )
                root_ids[start:stop] = ids[start + _label_components(adjacency)]
            yield pa.record_batch(
                {"a": root_ids[root_ids != ids], "b": ids[root_ids != ids]}
            )

    return (
        assignments.select("doc_id", F.xxhash64("bucket", "block").alias("block"))
        .join(texts, "doc_id")
        .repartition(get_shuffle_partitions(texts.sparkSession), "block")
        .sortWithinPartitions("block", "doc_id")
        .mapInArrow(find_edges, "a bigint, b bigint")
    )


def compute_similarity_matrix(bags: WeightedSets, start: int, stop: int) -> np.ndarray:
    """Compute pairwise weighted Jaccard similarities for the bags in ``[start, stop)``. Weights must be counts.

    Treating the n-th occurrence of an element as a separate feature turns the sum of minima into a dot product.
    """
    bounds = bags.bounds[start : stop + 1]
    n_bags = stop - start
    entry, occurrence = expand_segments(bags.weights[bounds[0] : bounds[-1]])
    bag_ids = np.repeat(np.arange(n_bags), np.diff(bounds))[entry]
    features = bags.elements[bounds[0] + entry] + occurrence.view(np.uint64)
    order = np.argsort(features)
    doc_freq = np.diff(find_run_offsets(features[order]))
    rows = bag_ids[order][np.repeat(doc_freq > 1, doc_freq)]
    columns = expand_segments(doc_freq[doc_freq > 1])[0]

    totals = np.bincount(bag_ids, minlength=n_bags)
    overlaps = np.zeros((n_bags, n_bags))
    for lo, hi in pairwise(find_run_offsets(columns // max(1, _CHUNK_CELLS // n_bags))):
        chunk = np.zeros((n_bags, columns[hi - 1] - columns[lo] + 1), np.float32)
        chunk[rows[lo:hi], columns[lo:hi] - columns[lo]] = 1
        overlaps += chunk @ chunk.T
    np.fill_diagonal(overlaps, totals)
    return overlaps / (totals[:, None] + totals - overlaps)


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the lowest node index in its connected component."""
    labels = np.arange(len(adjacency))
    for node in np.flatnonzero(adjacency.sum(axis=1) > 1):
        frontier = [node] if labels[node] == node else []
        while len(frontier):
            frontier = np.flatnonzero(
                adjacency[frontier].any(axis=0) & (labels != node)
            )
            labels[frontier] = node
    return labels
