import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chatlens.llm import jobs
from chatlens.llm.arrays import sizes_to_offsets
from chatlens.llm.components import connected_components
from chatlens.llm.dart_minhash import compute_signatures
from chatlens.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    find_duplicate_clusters,
    compute_similarity_matrix,
)
from chatlens.llm.words import WeightedSets, count_shingles
from chatlens.operators.literals import create_literal_df
from chatlens.workspace import Scratch
from tests.llm.corpora import TextGenerator, documents
from tests.support import data_folder, to_sorted_rows


def bag(text):
    words = (text or "").lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def similarity(first, second):
    intersection = sum(
        min(first[shingle], second[shingle]) for shingle in first.keys() & second.keys()
    )
    return intersection / (first.total() + second.total() - intersection)


def brute_force_clusters(rows):
    """Compute the expected duplicate clusters by comparing all document pairs."""
    clusters = {doc_id: doc_id for doc_id, _ in rows}
    for (a, first), (b, second) in combinations(
        [(doc_id, bag(text)) for doc_id, text in rows], 2
    ):
        if clusters[a] != clusters[b] and similarity(first, second) >= 0.8:
            min_label, max_label = sorted([clusters[a], clusters[b]])
            clusters = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in clusters.items()
            }
    return sorted(clusters.items())


def make_weighted_sets(*weights):
    elements = np.concatenate(
        [np.arange(len(vector), dtype=np.uint64) for vector in weights]
    )
    return WeightedSets(
        elements,
        np.concatenate(weights),
        sizes_to_offsets([len(vector) for vector in weights]),
    )


@pytest.mark.parametrize(
    ("size", "scale"), [(1, 1), (3, 0.01), (40, 1), (40, 500), (20_000, 3)]
)
def test_signature_match_rate_approximates_weighted_jaccard(size, scale):
    first, second = np.random.default_rng(size).exponential(scale, (2, size))
    first_signature, second_signature = compute_signatures(
        make_weighted_sets(first, second), 2000
    )
    expected = np.minimum(first, second).sum() / np.maximum(first, second).sum()
    assert np.isfinite(first_signature).all()
    assert (first_signature == second_signature).mean() == pytest.approx(
        expected, abs=0.04
    )


def test_signatures_are_independent_of_batching():
    sets = [np.random.default_rng(n).integers(1, 9, 1 + n) for n in range(30)]
    batched = compute_signatures(make_weighted_sets(*sets, np.zeros(2, int)), 16)
    assert np.array_equal(
        batched[:-1],
        [compute_signatures(make_weighted_sets(weights), 16)[0] for weights in sets],
    )
    assert np.isinf(batched[-1]).all()


def test_similarity_matrix_matches_brute_force():
    rng = random.Random(4)
    texts = [
        " ".join(rng.choices(["a", "B", "b", "x" * 40], k=rng.randint(0, 60)))
        for _ in range(25)
    ]
    expected = [
        [similarity(bag(first), bag(second)) for second in texts[2:]]
        for first in texts[2:]
    ]
    assert np.allclose(
        compute_similarity_matrix(count_shingles(pa.array(texts)), 2, 25), expected
    )


def test_connected_components_of_chain_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(999, n) for n in range(100, 400)]
        + [(-5, -7), (-7, -5)]
    )
    with Scratch(spark, "test") as scratch:
        actual = dict(
            connected_components(
                create_literal_df(spark, edges, "a bigint, b bigint"), scratch
            ).collect()
        )
    assert actual == dict.fromkeys(range(41), 0) | dict.fromkeys(
        [*range(100, 400), 999], 100
    ) | {-5: -7, -7: -7}


@pytest.mark.parametrize("block_documents", [512, 4])
def test_splitting_skewed_buckets_preserves_clusters(spark, block_documents):
    generator = TextGenerator(5)
    original = generator.prose(150)
    boilerplate = generator.prose(100)
    edit_chain = [generator.prose(120)]
    for step in range(8):
        edit_chain.append(
            generator.edited(edit_chain[-1], [10 * step + 5, 10 * step + 10])
        )
    variants = [
        generator.edited(original, generator.random.sample(range(0, 150, 12), n % 6))
        for n in range(90)
    ]
    boilerplate_texts = [f"{boilerplate} {generator.prose(20)}" for _ in range(40)]
    texts = (
        variants
        + edit_chain
        + boilerplate_texts
        + [generator.edited(text, [119]) for text in boilerplate_texts[:10]]
    )
    rows = list(enumerate(generator.random.sample(texts, len(texts))))
    clusters_df = find_duplicate_clusters(
        documents(spark, rows), NearDedupConfig(block_documents=block_documents)
    )
    assert to_sorted_rows(clusters_df) == brute_force_clusters(rows)


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    generator = TextGenerator(6)
    first = generator.prose(104).split()
    second = generator.prose(104).split()
    long = generator.prose(60_000)
    rows = [
        *enumerate(
            [
                None,
                "",
                " \n",
                "two words",
                "Two\twords",
                "two others",
                long,
                generator.edited(long, [7]),
            ]
        ),
        *enumerate(map(" ".join, [first, first[:84], second, second[:83]]), 10),
        (20, "said twice"),
        (20, "said twice"),
        (20, "and once otherwise"),
        (None, "two words"),
        (None, None),
    ]
    docs_df = documents(spark, rows)
    expected = {
        0: 0,
        1: 0,
        2: 0,
        3: 3,
        4: 3,
        5: 5,
        6: 6,
        7: 6,
        10: 10,
        11: 10,
        12: 12,
        13: 13,
        20: 20,
    }
    assert to_sorted_rows(find_duplicate_clusters(docs_df)) == list(expected.items())
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert [row[0] for row in to_sorted_rows(deduped_df)] == [
        None,
        None,
        0,
        3,
        5,
        6,
        10,
        12,
        13,
        20,
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_job_matches_brute_force(spark):
    data_dir = data_folder("sf0.001")
    expected = brute_force_clusters(
        to_sorted_rows(
            pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
        )
    )
    assert to_sorted_rows(jobs.near_duplicate_classes(spark, data_dir)) == [
        (a, b, a != b) for a, b in expected
    ]
