import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chatlens.llm import jobs, quality
from chatlens.llm.quality_features import extract_quality_features
from chatlens.llm.tables import held_out, read_table
from chatlens.operators.literals import create_literal_df
from tests.llm.corpora import TextGenerator, documents
from tests.support import data_folder, to_sorted_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus with clean text at even IDs and deliberately corrupted text at odd IDs."""
    generator = TextGenerator(17)
    corruptions = [
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: text[:40] * 20,
        lambda text: "#" * len(text),
    ]
    texts = [generator.prose(30 + n) for n in range(200)]
    return documents(
        spark,
        [
            (n, corruptions[n % 3](text) if n % 2 else text)
            for n, text in enumerate(texts)
        ],
    )


def test_bradley_terry_recovers_true_weights():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0])
    features = rng.normal(size=(300, 3))
    first, second = rng.integers(300, size=(2, 20_000))
    first_won = (
        rng.logistic(size=20_000) < (features[first] - features[second]) @ weights
    )
    fitted = quality.fit_bradley_terry(
        features, np.where(first_won, first, second), np.where(first_won, second, first)
    )
    assert fitted == pytest.approx(weights, abs=0.08)


def test_features_are_independent_of_batching_and_block_size(monkeypatch):
    texts = pa.array(["a", None, TextGenerator(18).prose(300), "", "b c\nb c", "é"])
    per_row_features = np.vstack(
        [extract_quality_features(texts[n : n + 1]) for n in range(len(texts))]
    )
    monkeypatch.setattr("chatlens.llm.gram_counts._BLOCK_BYTES", 7)
    assert np.array_equal(extract_quality_features(texts), per_row_features)


def test_preference_model_ranks_unseen_documents(spark, corpus):
    pairs = [(n, n + 1) for n in range(0, 100, 2)] + [(None, 1), (0, 999)]
    ranker = quality.fit_from_preferences(
        corpus, create_literal_df(spark, pairs, "winner_id bigint, loser_id bigint")
    )
    filtered_df = quality.filter_by_quality(
        corpus.filter("doc_id >= 100"), ranker, drop_share=0.5
    )
    assert filtered_df.columns == corpus.columns
    assert to_sorted_rows(filtered_df.select("doc_id")) == [
        (n,) for n in range(100, 200, 2)
    ]


def test_handles_edge_case_labels_and_documents(spark, corpus):
    labels = [(n, 1 - n % 2) for n in range(100)] + [
        (None, 1),
        (101, None),
        (1, 1),
        (0, 1),
        (999, 0),
        (103, 7),
    ]
    ranker = quality.fit_from_labels(
        corpus.union(corpus), documents(spark, labels, LABELS_SCHEMA)
    )
    baseline_ranker = quality.fit_from_labels(
        corpus, documents(spark, labels[:100], LABELS_SCHEMA)
    )
    assert np.array_equal(ranker.weights, baseline_ranker.weights)
    prose = TextGenerator(19).prose(80)
    rows = [
        (None, prose),
        (1, None),
        (2, ""),
        (3, prose),
        (3, prose),
        (4, "#" * 3_000_000),
    ]
    scores = [
        row[2]
        for row in to_sorted_rows(
            quality.score_documents(documents(spark, rows), ranker)
        )
    ]
    assert scores[0] == scores[3] == scores[4] > 0.9 and scores[5] < 0.1
    assert 0 <= scores[1] == scores[2] <= 1


@pytest.mark.parametrize("labels", [[], [(0, 1), (2, 1)]])
def test_selects_all_documents_with_equal_scores_without_training_pairs(
    spark, corpus, labels
):
    ranker = quality.fit_from_labels(corpus, documents(spark, labels, LABELS_SCHEMA))
    ((score, selected),) = (
        quality.score_documents(corpus, ranker)
        .select("score", "selected")
        .distinct()
        .collect()
    )
    assert score >= 0.5 and selected
    assert quality.score_documents(documents(spark, []), ranker).isEmpty()


def test_quantiles_are_exact(spark):
    strengths_df = create_literal_df(
        spark, [(1.0,), (2.0,), (2.0,), (3.0,)], "strength double"
    )
    assert [
        quality.strength_quantile(strengths_df, q) for q in (0, 0.24, 0.25, 0.74, 0.75)
    ] == [1, 1, 2, 2, 3]


def test_job_predicts_held_out_labels_without_leakage(spark, tmp_path):
    data_dir = data_folder("sf0.1")
    labels_df = read_table(spark, data_dir, "labels")
    scores_df = jobs.quality_scores(spark, data_dir)
    is_correct = (F.col("predicted") == F.col("quality")).cast("int")
    recall_df = (
        scores_df.filter("held_out")
        .join(labels_df, "doc_id")
        .groupBy("quality")
        .agg(F.avg(is_correct))
    )
    assert min(dict(recall_df.collect()).values()) > 0.9

    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    flipped_label = F.when(held_out(), 1 - F.col("quality")).otherwise(F.col("quality"))
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert to_sorted_rows(jobs.quality_scores(spark, str(tmp_path))) == to_sorted_rows(
        scores_df
    )
