import random
from collections import Counter
from itertools import count

import pytest
from pyspark.mllib.regression import LabeledPoint
from pyspark.mllib.tree import GradientBoostedTrees
from pyspark.sql import functions as F

from chatlens.functions import trees
from chatlens.functions.text import Featurizer
from chatlens.functions.trees import Node, Tree
from chatlens.operators.sentiment import SentimentModel
from chatlens.sources import models
from chatlens.stores.registry import ModelRegistry
from tests import brute_force, made_up
from tests.support import evaluate_column_function

HASH_WIDTH = 12


def random_model(seed):
    """Build a random ensemble of max depth 9, with unordered nodes and thresholds at, between and below term counts."""
    rng = random.Random(seed)

    def build_subtree(node_id, depth, ids):
        if depth == 0 or rng.random() < 0.2:
            return [Node(node_id, prediction=round(rng.uniform(-1, 1), 6))]
        left, right = next(ids), next(ids)
        split = Node(
            node_id,
            rng.randrange(HASH_WIDTH),
            rng.choice([-0.5, 0.0, 0.5, 1.0, 2.5]),
            left,
            right,
        )
        return [
            *build_subtree(right, depth - 1, ids),
            split,
            *build_subtree(left, depth - 1, ids),
        ]

    ensemble = tuple(
        Tree(rng.choice([1.0, 0.1]), tuple(build_subtree(1, depth, count(5, 3))))
        for depth in range(10)
    )
    return SentimentModel("random", ensemble, Featurizer(HASH_WIDTH, ("b",)))


def test_margins_match_reference_tree_traversal(spark, monkeypatch):
    monkeypatch.setattr(trees, "_SLICE_CELLS", 100)
    rng, model = random.Random(1), random_model(2)
    texts = [
        " ".join(rng.choices("abcdefgh😀", k=rng.randrange(15))) for _ in range(200)
    ] + [None, "", "  "]
    rng.shuffle(texts)
    columns = [
        function("message")
        for function in (model.features.buckets, model.margin, model.staged_margins)
    ]
    for buckets, margin, staged_margins in (
        made_up.texts(spark, texts).select(*columns).collect()
    ):
        if buckets is None:
            assert (margin, staged_margins) == (None, None)
        else:
            assert staged_margins == [
                brute_force.margin(model.trees[:n], Counter(buckets))
                for n in range(1, 11)
            ]
            assert margin == staged_margins[-1]


def test_vector_margin_scores_only_vectors_of_expected_size(spark):
    rng, model = random.Random(3), random_model(4)
    vectors = [
        [rng.choice([-1.0, 0.0, 0.5, 0.7, 3.0]) for _ in range(HASH_WIDTH)]
        for _ in range(50)
    ]
    vectors_df = spark.createDataFrame(
        [(v,) for v in (None, [], [1.0] * 13, *vectors)], "counts array<double>"
    )
    for counts, margin in vectors_df.select(
        "counts", model.vector_margin("counts")
    ).collect():
        assert margin == (
            brute_force.margin(model.trees, counts) if counts in vectors else None
        )


def test_margin_rounding_to_zero_is_classified_negative(spark):
    leaf_trees = tuple(
        Tree(1.0, (Node(1, prediction=value),)) for value in (0.1, 0.2, -0.3)
    )
    assert evaluate_column_function(
        spark, SentimentModel("even", leaf_trees).sentiment, ["a", None]
    ) == {"a": 0.0, None: None}


def test_save_and_load_preserves_model_and_featurizer_settings(spark, tmp_path):
    for model in (
        random_model(5),
        SentimentModel("plain", made_up.MODEL.trees, Featurizer(500, ())),
    ):
        models.save_model(spark, model, str(tmp_path / model.name))
        assert models.load_model(spark, str(tmp_path / model.name)) == model


def test_imported_model_matches_mllib_predictions(spark, tmp_path):
    rng = random.Random(6)
    hashing_tf = spark._jvm.org.apache.spark.mllib.feature.HashingTF(50)
    buckets = {
        token: hashing_tf.indexOf(token)
        for token in ("a", "the", "good", "все", "дуже", "😀", ":(")
    }
    vectors = {}
    for _ in range(80):
        tokens = rng.choices(list(buckets), k=5)
        counts = Counter(buckets[token] for token in tokens)
        vectors[" ".join(tokens)] = [float(counts[bucket]) for bucket in range(50)]
    points = [
        LabeledPoint(text.count("все") >= text.count(":(") + 1, vector)
        for text, vector in vectors.items()
    ]
    mllib_model = GradientBoostedTrees.trainClassifier(
        spark.sparkContext.parallelize(points, 1), {}, numIterations=3
    )
    mllib_model.save(spark.sparkContext, str(tmp_path / "mllib"))

    model = models.import_mllib_model(
        spark, str(tmp_path / "mllib"), "imported", Featurizer(width=50)
    )
    expected = {text: mllib_model.predict(vector) for text, vector in vectors.items()}
    assert [tree.weight for tree in model.trees] == [1.0, 0.1, 0.1] and set(
        expected.values()
    ) == {0.0, 1.0}
    assert evaluate_column_function(spark, model.sentiment, vectors) == expected


def test_load_rejects_unknown_ambiguous_and_oversized_models(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path / "models")
    for model in (made_up.MODEL, made_up.ALWAYS_POSITIVE):
        models.models_to_dataframe(spark, model).write.parquet(path, "append")
    assert models.load_model(spark, path, "good") == made_up.MODEL
    for name in (None, "absent"):
        with pytest.raises(LookupError):
            models.load_model(spark, path, name)
    monkeypatch.setattr(models, "MAX_NODES", 2)
    with pytest.raises(ValueError, match="more than 2 tree nodes"):
        models.load_model(spark, path, "good")


@pytest.mark.parametrize(
    "nodes",
    [
        (Node(1, 5, 0.5, 2, 3), Node(2, prediction=1.0)),
        (Node(1, 5, 0.5, 1, 2), Node(2, prediction=1.0)),
        (Node(1, 2000, 0.5, 2, 3), Node(2, prediction=1.0), Node(3, prediction=1.0)),
    ],
    ids=["missing child", "cycle", "bucket out of range"],
)
def test_rejects_invalid_trees(spark, nodes):
    with pytest.raises(ValueError):
        SentimentModel("broken", (Tree(1.0, nodes),)).margin(F.lit("a"))


def test_registry_reads_models_promoted_by_another_writer(spark, tmp_path):
    reader, writer = (ModelRegistry(spark, str(tmp_path)) for _ in range(2))
    assert reader.latest() is None
    for model in (made_up.MODEL, made_up.ALWAYS_POSITIVE):
        writer.promote(model)
        assert reader.latest() == model
