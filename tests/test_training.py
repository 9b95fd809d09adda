"""Training tests that use a synthetic corpus with a few predictive tokens and 10% label noise."""

import json
import math
import random
import threading

import pytest

from chatlens.functions.text import Featurizer
from chatlens.operators import corpus
from chatlens.plans import training
from chatlens.plans.languages_sql import DETECT_LANGUAGE_SQL
from chatlens.plans.scoring_sql import ENRICH_TOPIC_RECORDS_SQL
from chatlens.sources.models import load_model
from chatlens.sources.tables import read_table, table_path
from chatlens.sources.topics import compute_batch_limit, open_topic
from chatlens.streaming import replays
from chatlens.streaming.replays_sql import UPDATES_TO_ENRICHED_STREAM_SQL
from tests import made_up
from tests.support import data_folder, to_sorted_rows, run_sql


def make_synthetic_posts():
    rng, posts = random.Random(1), []
    for _ in range(600):
        is_positive = rng.random() < 0.65
        sentiment_token = rng.choice(
            ["good", "fine"] if is_positive != (rng.random() < 0.1) else ["bad", "poor"]
        )
        tokens = [
            sentiment_token,
            *rng.choices(["day", "tea", "😀", ""], k=3),
            "ДОБРЕ" if is_positive else "погано",
        ]
        posts.append((" ".join(tokens), str(is_positive).lower()))
    return [
        *posts,
        (None, "false"),
        (None, "false"),
        ("", "true"),
        ("  ", "false"),
        ("x", None),
        ("y", "true/false"),
    ]


def write_lines(path, posts, extra_lines=()):
    path.parent.mkdir(exist_ok=True)
    path.write_text(
        "\n".join(
            [
                *(
                    json.dumps({"message": text, "isPositive": label})
                    for text, label in posts
                ),
                *extra_lines,
            ]
        )
    )
    return str(path)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    base_dir = str(tmp_path_factory.mktemp("posts"))
    made_up.make_table_with_ids(
        spark, "labelled_posts", make_synthetic_posts()
    ).write.parquet(table_path(base_dir, "labelled_posts"))
    archive_rows = [
        made_up.make_archive_row(i, text)
        for i, text in enumerate(["GOOD tea", "poor day", None, "", " ", "unseen"])
    ]
    made_up.table(spark, "chat_messages", archive_rows).write.parquet(
        table_path(base_dir, "chat_messages")
    )
    return base_dir


@pytest.fixture
def tokenizations(monkeypatch):
    """Record the Featurizer used by each plan step that tokenizes text."""
    calls, original_tokens = [], Featurizer.tokens
    monkeypatch.setattr(
        Featurizer,
        "tokens",
        lambda self, text: calls.append(self) or original_tokens(self, text),
    )
    return calls


def test_model_trained_at_startup_mostly_agrees_with_pretrained_model(spark, tmp_path):
    data_dir = data_folder("sf0.01")
    actual_rows = to_sorted_rows(
        replays.train_then_score_stream(spark, data_dir, str(tmp_path))
    )
    baseline_rows = to_sorted_rows(run_sql(ENRICH_TOPIC_RECORDS_SQL, data_dir))
    assert [(*row[:-1], row[-1] is None) for row in actual_rows] == [
        (*row[:-1], row[-1] is None) for row in baseline_rows
    ]
    matches = [
        actual == baseline
        for actual, baseline in zip(actual_rows, baseline_rows)
        if actual[-1] is not None
    ]
    assert sum(matches) >= 0.8 * len(matches)
    assert all(
        row.split_error < 0.35
        for row in spark.read.parquet(f"{tmp_path}/training/report/accuracy").collect()
    )
    trees = load_model(spark, f"{tmp_path}/training/model").trees
    assert [tree.weight for tree in trees] == [1.0] + [0.1] * 29 and max(
        tree.depth() for tree in trees
    ) == 6


def test_batch_limit_counts_files_for_folder_topic_and_records_for_kafka():
    folder_topic, kafka_topic = (
        open_topic(uri, batch_limit=compute_batch_limit(uri, 8))
        for uri in ("topic", "kafka://made.up:9092")
    )
    options = kafka_topic.source_options()
    assert (
        folder_topic.files_per_batch
        == int(options["maxOffsetsPerTrigger"]) / int(options["maxRecordsPerPartition"])
        == 8
    )
