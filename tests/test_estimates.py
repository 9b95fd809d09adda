"""Compare the approximate aggregation jobs with exact counts."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chatlens.operators.chats import daily_reach
from chatlens.plans import chats, languages, records, scoring, vocabulary
from chatlens.plans.shared_sql import DECODED_RECORDS_CTE, SENT_SECONDS_EXPR, tokens_cte
from chatlens.sources.tables import read_table
from tests import made_up
from tests.support import data_folder, to_sorted_rows, run_sql

OCCURRENCES_CTE = f"""
WITH {tokens_cte("chat_messages")},
occurrences AS (
    SELECT date_trunc('week', archived_at)::DATE AS week, token, bucket FROM chat_messages JOIN tokens USING (message)
)"""


@pytest.fixture
def data_dir():
    return data_folder("sf0.1")


def about(values):
    return pytest.approx(len(set(values) - {None}), rel=0.05, abs=2)


def test_vocabulary_sizes(spark, data_dir):
    weekly_tokens_sql = f"""{OCCURRENCES_CTE}
        SELECT week, count(*), list(DISTINCT token) FROM occurrences WHERE token <> '' GROUP BY week"""
    expected, cumulative_tokens = [], set()
    for week, count, tokens in to_sorted_rows(run_sql(weekly_tokens_sql, data_dir)):
        cumulative_tokens.update(tokens)
        expected.append((week, count, about(tokens), about(cumulative_tokens)))
    assert (
        to_sorted_rows(vocabulary.approx_vocabulary_size(spark, data_dir)) == expected
    )


def test_frequent_tokens(spark, data_dir):
    counts = run_sql(
        f"{OCCURRENCES_CTE} SELECT token, bucket, count(*) FROM occurrences GROUP BY ALL",
        data_dir,
    )
    exact_counts = {
        (token, bucket): count for token, bucket, count in to_sorted_rows(counts)
    }
    total = sum(exact_counts.values())
    estimates = to_sorted_rows(vocabulary.approx_frequent_tokens(spark, data_dir))
    assert {key for key, count in exact_counts.items() if count >= 0.002 * total} <= {
        row[:2] for row in estimates
    }
    for token, bucket, occurrences, reported_total in estimates:
        assert reported_total == total
        assert (
            abs(occurrences - exact_counts[token, bucket])
            <= 0.001 * total
            <= exact_counts[token, bucket]
        )


def test_active_senders(spark, data_dir):
    scored_df = read_table(spark, data_dir, "chat_messages").join(
        scoring.score_messages(spark, data_dir), "archive_id"
    )
    rows = scored_df.select(
        F.col("archived_at").cast("date"), "from_username", "chat_id", "sentiment"
    ).collect()
    expected = []
    for day in sorted({row[0] for row in rows}):
        _, senders, chat_ids, sentiments = zip(*(row for row in rows if row[0] == day))
        negative_senders = [
            sender for sender, sentiment in zip(senders, sentiments) if sentiment == 0
        ]
        week_senders = [row[1] for row in rows if 0 <= (day - row[0]).days < 7]
        expected.append(
            (
                day,
                len(senders),
                about(senders),
                about(chat_ids),
                about(negative_senders),
                about(week_senders),
            )
        )
    assert to_sorted_rows(chats.approx_active_senders(spark, data_dir)) == expected


def test_sender_counts_include_empty_names_and_exclude_nulls(spark):
    rows = [
        made_up.make_archive_row(
            day, None, chat=None, sender=sender, arrived=day * 86_400
        )
        for day, sender in ((0, None), (1, ""), (7, "bo"), (8, None))
    ]
    scored_df = made_up.table(spark, "chat_messages", rows).withColumn(
        "sentiment", F.lit(1.0)
    )
    reach_df = daily_reach(scored_df).select(
        "archive_day", "senders", "chats", "negative_senders", "week_senders"
    )
    assert [row[1:] for row in to_sorted_rows(reach_df)] == [
        (0, 0, 0, 0),
        (1, 0, 0, 1),
        (1, 0, 0, 2),
        (0, 0, 0, 1),
    ]


def test_delivery_lag(spark, data_dir):
    sorted_lags_sql = f"""
        WITH {DECODED_RECORDS_CTE} SELECT topic, log_time::DATE, list(lag ORDER BY lag)
        FROM (SELECT *, epoch_us(log_time) // 1000 - 1000 * {SENT_SECONDS_EXPR} AS lag FROM decoded)
        WHERE lag IS NOT NULL GROUP BY ALL"""
    estimates = to_sorted_rows(records.approx_delivery_lag(spark, data_dir))
    for (topic, day, lags), row in zip(
        to_sorted_rows(run_sql(sorted_lags_sql, data_dir)), estimates, strict=True
    ):
        assert (*row[:3], row[-1]) == (topic, day, len(lags), lags[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:6]):
            ranks = range(
                bisect_left(lags, estimate) + 1, bisect_right(lags, estimate) + 1
            )
            assert any(
                abs(rank - quantile * len(lags)) <= 0.002 * len(lags) + 1
                for rank in ranks
            )


def test_language_shares(spark, data_dir):
    messages_df = read_table(spark, data_dir, "chat_messages").filter(
        "message IS NOT NULL"
    )
    detected_df = languages.detect_language(spark, data_dir).join(
        messages_df, "archive_id", "left_semi"
    )
    exact_counts = Counter(dict(detected_df.groupBy("lang").count().collect()))
    rows = languages.sampled_language_shares(spark, data_dir).collect()
    sample_size = sum(row.sampled for row in rows)
    profile_names = {
        row.file_name
        for row in read_table(spark, data_dir, "language_profiles").collect()
    }
    assert sorted(row.lang for row in rows) == sorted(profile_names | {"unknown"})
    assert abs(sample_size - exact_counts.total() / 10) <= 1.5 * math.sqrt(
        exact_counts.total()
    )
    for row in rows:
        assert (row.population, row.sample_size, row.share) == (
            exact_counts.total(),
            sample_size,
            row.sampled / sample_size,
        )
        assert abs(
            row.share - exact_counts[row.lang] / exact_counts.total()
        ) <= 2.5 / math.sqrt(sample_size)
