import math
import random
import re
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from chatlens.operators import chats, vocabulary
from chatlens.operators.literals import create_literal_df
from tests import made_up
from tests.made_up import make_archive_row
from tests.support import to_sorted_rows


def make_margins_df(spark, rows):
    return create_literal_df(spark, rows, "label int, margin double")


def examples(spark, *texts):
    rows = [(post_id, 1, text) for post_id, text in enumerate(texts)]
    return create_literal_df(spark, rows, "post_id bigint, label int, message string")


@pytest.mark.parametrize("blocks", [1, 40])
def test_negative_streaks_span_partition_boundaries(spark, configure, blocks):
    configure("spark.sql.shuffle.partitions", blocks)
    rng = random.Random(3)
    sender_weights = {
        "grim": [1, 30, 5],
        "": [5, 5, 2],
        "sad": [0, 1, 1],
        "glad": [1, 0, 0],
        "mute": [0, 0, 1],
        "x": [1, 9, 0],
    }
    sender_texts = {
        sender: rng.choices(["good", "bad", None], weights, k=150)
        for sender, weights in sender_weights.items()
    }
    rows = [
        make_archive_row(
            1_000 * sender_idx + i,
            text,
            sender=sender,
            arrived=i // 60,
            name=f"n{i}" if i < 100 else None,
        )
        for sender_idx, (sender, texts) in enumerate(sender_texts.items())
        for i, text in enumerate(texts)
    ]
    rng.shuffle(rows)

    def get_longest_negative_streak(texts):
        return max(
            (
                len(list(run))
                for text, run in groupby(filter(None, texts))
                if text == "bad"
            ),
            default=0,
        )

    summary_df = chats.summarise_senders(
        made_up.table(spark, "chat_messages", rows), made_up.MODEL
    )
    assert to_sorted_rows(summary_df) == sorted(
        (
            sender,
            150,
            1,
            "n99",
            texts.count("good"),
            texts.count("bad"),
            get_longest_negative_streak(texts),
        )
        for sender, texts in sender_texts.items()
    )


def test_unseen_tokens_with_skewed_token_distribution(spark, either_join):
    texts = ["hot hot new"] * 200 + ["new  other", "", None, "RARE"]
    messages_df = made_up.table(
        spark,
        "chat_messages",
        [make_archive_row(i, text) for i, text in enumerate(texts)],
    )
    report_df = vocabulary.unseen_tokens(
        messages_df.withColumn("lang", F.lit("xa")), examples(spark, "hot  rare")
    )
    assert to_sorted_rows(report_df) == [("xa", 203, 603, 202, 202 / 603, 2)]


def test_unseen_tokens_partition_count_scales_with_text_size(
    spark, either_join, monkeypatch, capsys
):
    monkeypatch.setattr(vocabulary, "_TASK_TEXT_BYTES", 80)
    messages_df = made_up.table(
        spark, "chat_messages", [make_archive_row(i, "hot new") for i in range(199)]
    )
    report_df = vocabulary.unseen_tokens(
        messages_df.withColumn("lang", F.lit("xa")), examples(spark, "hot tea")
    )
    report_df.explain()
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*(?:token|archive_id)#.*, (\d+)\)",
        capsys.readouterr().out,
    )
    assert set(partition_counts) == {"20"}
    assert to_sorted_rows(report_df) == [("xa", 199, 398, 199, 0.5, 0)]


def test_drift_breaks_ties_by_lowest_bucket_and_is_null_without_training_tokens(spark):
    messages_df = made_up.table(
        spark,
        "chat_messages",
        [make_archive_row(1, "a a the"), make_archive_row(2, " ", arrived=10**6)],
    )
    drift_df = vocabulary.compute_weekly_drift(
        messages_df, examples(spark, "a good the")
    )
    assert to_sorted_rows(drift_df) == [
        (made_up.START.date(), 3, pytest.approx(1 / 3), made_up.GOOD_BUCKET)
    ]
    assert to_sorted_rows(
        vocabulary.compute_weekly_drift(messages_df, examples(spark, " "))
    ) == [(made_up.START.date(), 3, None, None)]
