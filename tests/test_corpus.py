import logging
import math
from collections import Counter

import pytest
from chatlens.operators import corpus
from chatlens.operators.features import build_previews
from chatlens.plans import corpus as corpus_jobs
from chatlens.plans import features as feature_jobs
from chatlens.sources.tables import read_table, table_path
from tests import made_up
from tests.support import data_folder, to_sorted_rows

EDGE_CASE_POSTS = [
    ("a", "true"),
    ("", "false"),
    (None, "false"),
    ("b", None),
    ("c", "TRUE"),
    ("d", "untrue"),
    ("e", "true/false"),
    ("  ", "true "),
]


def test_classes_use_substring_match_and_labels_use_exact_match(spark):
    posts = made_up.make_table_with_ids(spark, "labelled_posts", EDGE_CASE_POSTS)
    routed_df = corpus.label_or_reject(corpus.explode_classes(posts)).select(
        "post_id", "class_name", "label", "reject_reason"
    )
    assert to_sorted_rows(routed_df) == [
        (1, "positive", 1, None),
        (2, "negative", 0, None),
        (3, "negative", None, "null_message"),
        (6, "positive", 0, None),
        (7, "negative", 0, None),
        (7, "positive", 0, None),
        (8, "positive", 0, None),
    ]
    assert to_sorted_rows(corpus.count_classes(posts)) == [(8, 4, 3, 2, 3, 6, 1)]


def test_post_ids_are_unique_for_duplicates_and_stable_across_inserts_and_reordering(
    spark, monkeypatch
):
    monkeypatch.setattr(corpus, "_COPIES_PER_ROW", 4)
    rows = [("same", "true")] * 11 + [
        ("true", None),
        (None, "true"),
        (None, None),
        ("same", "false"),
    ]

    def assign_ids(posts):
        return to_sorted_rows(
            corpus.assign_post_ids(
                made_up.make_table_with_ids(spark, "labelled_posts", posts).drop(
                    "post_id"
                )
            )
        )

    posts = assign_ids(rows)
    assert Counter(post[1:] for post in posts) == Counter(rows)
    assert len({post[0] for post in posts}) == len(rows)
    assert set(posts) < set(assign_ids([("same", "true"), *reversed(rows)]))


def test_class_balance_writes_complete_balanced_dataset(spark, tmp_path):
    result = corpus_jobs.class_balance(
        spark, data_folder("sf0.01"), str(tmp_path / "out")
    ).collect()
    sizes = Counter(row.class_name for row in result)
    assert {row.class_size for row in result} == {min(sizes.values())}
    assert Counter(row.class_name for row in result if row.kept) == dict.fromkeys(
        sizes, min(sizes.values())
    )
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert {"message", "label"} <= set(output_df.columns)
    assert to_sorted_rows(output_df.select("post_id", "class_name")) == sorted(
        row[:2] for row in result if row.kept
    )


def test_train_split_is_near_70_percent_in_every_subset(spark, tmp_path):
    data_dir = data_folder("sf0.1")
    rows = to_sorted_rows(
        corpus_jobs.train_validation_split(spark, data_dir, str(tmp_path / "out"))
    )
    for subset in (
        rows,
        rows[: len(rows) // 2],
        *([row for row in rows if row[1] == label] for label in (0, 1)),
    ):
        assert abs(
            sum(row[2] == "train" for row in subset) - 0.7 * len(subset)
        ) <= 2 * math.sqrt(len(subset))
    assert {path.name for path in (tmp_path / "out").glob("split=*")} == {
        "split=train",
        "split=validation",
    }
    repartitioned_df = corpus.examples(
        read_table(spark, data_dir, "labelled_posts").repartition(7)
    )
    assert to_sorted_rows(corpus.with_split(repartitioned_df).drop("message")) == rows


def test_routing_writes_and_logs_accepted_and_rejected_posts(spark, tmp_path, caplog):
    made_up.make_table_with_ids(spark, "labelled_posts", EDGE_CASE_POSTS).write.parquet(
        table_path(tmp_path, "labelled_posts")
    )
    with caplog.at_level(logging.INFO, "chatlens"):
        corpus_jobs.label_and_route_posts(spark, str(tmp_path), str(tmp_path / "out"))
    assert "Accepted 6 posts and rejected 1." in caplog.messages
    assert (
        spark.read.parquet(str(tmp_path / "out/outcome=rejected")).first().post_id == 3
    )


def test_tokenless_examples_get_an_all_zero_vector(spark, tmp_path):
    posts = made_up.make_table_with_ids(
        spark, "labelled_posts", [("це  дуже все все", "true"), ("  ", "false")]
    )
    posts.write.parquet(table_path(tmp_path, "labelled_posts"))
    feature_jobs.hashed_term_counts(spark, str(tmp_path), str(tmp_path / "out"))
    vector, zero_vector = (
        row.features
        for row in spark.read.parquet(str(tmp_path / "out"))
        .orderBy("post_id")
        .collect()
    )
    assert (vector.size, dict(zip(vector.indices, vector.values))) == (
        2000,
        {632: 1, 681: 2, 1372: 1, 1684: 1},
    )
    assert (zero_vector.size, zero_vector.numNonzeros()) == (2000, 0)


def test_previews_list_tokens_and_bucket_counts(spark):
    rows = [
        ("Це ДОБРЕ дуже все все ", "true"),
        ("  ", "false"),
        (None, "true/false"),
        (None, None),
    ]
    assert to_sorted_rows(
        build_previews(made_up.make_table_with_ids(spark, "labelled_posts", rows))
    ) == [
        ("features", 1, 1, "632:1,681:2,1372:1,1684:1"),
        ("features", 2, 0, ""),
        ("reject", 3, None, "null_message"),
        ("tokens", 1, 1, "це  дуже все все"),
        ("tokens", 2, 0, ""),
    ]


def test_vector_lines_become_dense_vectors_or_are_quarantined(spark, tmp_path):
    lines = made_up.make_table_with_ids(
        spark, "vector_lines", [("0 2 -0",), ("0 0",), ("1,5",), (None,)]
    )
    lines.write.parquet(table_path(tmp_path, "vector_lines"))
    entries = feature_jobs.parse_vector_lines(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    assert to_sorted_rows(entries) == [(1, 1, 2.0, 3)]
    vectors = spark.read.parquet(str(tmp_path / "out/vectors")).collect()
    assert {row.vector_id: list(row.features) for row in vectors} == {
        1: [0, 2, 0],
        2: [0, 0],
    }
    assert to_sorted_rows(spark.read.parquet(str(tmp_path / "out/quarantine"))) == [
        (3, "1,5"),
        (4, None),
    ]
