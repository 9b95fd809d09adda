"""Compare jobs with plain Python reference implementations on ties, nulls, empty strings and malformed values."""

import json
import math
import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from functools import cache
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from chatlens import jobs
from chatlens.sources.tables import table_path
from tests import brute_force
from tests.brute_force import bucket, tokens, words
from tests.odd_tables import write_edge_case_tables
from tests.support import data_folder, sort_rows, to_sorted_rows

KINDS = ("message", "edited_message", "channel_post")
REFERENCE_IMPLEMENTATIONS = {}


def rule(function):
    REFERENCE_IMPLEMENTATIONS[function.__name__] = function
    return function


class Tables:
    """Load a data folder's rows as objects and provide cached margin scoring and language detection."""

    def __init__(self, folder):
        self.folder = folder
        self.models = defaultdict(list)
        for tree in sorted(self.rows("model_trees"), key=lambda tree: tree.tree_no):
            tree.nodes = [SimpleNamespace(**node) for node in tree.nodes]
            self.models[tree.model_name].append(tree)
        self.profiles = {
            row.file_name: json.loads(row.body)["freq"]
            for row in self.rows("language_profiles")
        }
        self.margin, self.language = cache(self._margin), cache(self._language)
        self.examples = [
            SimpleNamespace(
                post_id=post.post_id,
                message=post.message,
                label=int(post.is_positive == "true"),
            )
            for post in self.rows("labelled_posts")
            if post.message is not None
            and re.search("true|false", post.is_positive or "")
        ]
        self.messages = self.rows("chat_messages")
        for row in self.messages:
            row.sentiment = (
                None if row.message is None else float(self.margin(row.message) > 0)
            )
            row.day = (
                date(1970, 1, 1) + timedelta(seconds=int(row.date))
                if is_epoch_seconds(row.date)
                else None
            )

    def rows(self, name):
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(table_path(self.folder, name)).to_pylist()
        ]

    def _margin(self, text, model="current", num_trees=30, without=None):
        counts = Counter(bucket(token) for token in tokens(text) if token != without)
        return brute_force.margin(self.models[model][:num_trees], counts)

    def _language(self, text):
        scores = brute_force.language_scores(text, self.profiles)
        return (
            min(scores, key=lambda lang: (-scores[lang], lang)) if scores else "unknown"
        )


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def ratio(numerator, denominator):
    return numerator / denominator if denominator else None


def distinct(rows, column):
    return len({getattr(row, column) for row in rows} - {None})


def summarize_sentiment(rows):
    positives, negatives = (
        sum(row.sentiment == value for row in rows) for value in (1, 0)
    )
    return positives, negatives, ratio(positives, positives + negatives)


def most_common(counts):
    return min(counts, key=lambda name: (-counts[name], name), default=None)


def is_epoch_seconds(text):
    return bool(re.fullmatch("[0-9]{1,10}", text or ""))


def json_object(text):
    try:
        value = json.loads(text.decode() if isinstance(text, bytes) else text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def tokens_by_bucket(tables):
    bucket_tokens = group_by(
        (token for example in tables.examples for token in tokens(example.message)),
        bucket,
    )
    return [Counter(bucket_tokens[bucket_id]) for bucket_id in range(2000)]


@rule
def update_type_counts(tables):
    def get_update_kind(row):
        return next((kind for kind in KINDS if getattr(row, kind)), "other")

    for kind, rows in group_by(tables.rows("chat_updates"), get_update_kind).items():
        bodies = [getattr(row, kind) for row in rows if kind != "other"]
        forwarded = sum(
            kind == "message" and None not in (body["from"], body["chat"])
            for body in bodies
        )
        yield kind, len(rows), distinct(rows, "update_id"), sum(
            body["text"] is not None for body in bodies
        ), forwarded


@rule
def envelope_validation_report(tables):
    for key, rows in group_by(
        tables.rows("topic_records"), lambda row: (row.topic, row.log_partition)
    ).items():
        parsed, offsets = [json_object(row.value) for row in rows if row.value], {
            row.log_offset for row in rows
        }
        envelopes = [fields for fields in parsed if fields is not None]
        no_text, no_chat = (
            sum(fields.get(name) is None for fields in envelopes)
            for name in ("message", "chat_id")
        )
        status_counts = (
            len(envelopes) - no_text,
            no_text,
            len(rows) - len(parsed),
            parsed.count(None),
        )
        invalid_dates = sum(
            not is_epoch_seconds(str(fields.get("date"))) for fields in envelopes
        )
        gaps = set(range(min(offsets), max(offsets))) - offsets
        yield *key, len(rows), *status_counts, no_chat, invalid_dates, min(
            offsets
        ), max(offsets), len(gaps)


@rule
def ingest_quarantine_report(tables):
    body_schema = {
        "message_id": int,
        "date": int,
        "from": {"id": int},
        "chat": {"id": int},
    }

    def matches_schema(value, schema):
        if value is None or schema is int:
            return value is None or (type(value) is int and -(2**63) <= value < 2**63)
        return isinstance(value, dict) and all(
            matches_schema(value.get(name), dtype) for name, dtype in schema.items()
        )

    def classify_update(update):
        if update is None or not matches_schema(
            update, {"update_id": int} | dict.fromkeys(KINDS, body_schema)
        ):
            return "unreadable_line"
        message = update.get("message")
        required = {"no_id": update.get("update_id"), "other": message}
        required |= {
            "no_sender": (message or {}).get("from"),
            "no_chat": (message or {}).get("chat"),
        }
        return next(
            (reason for reason, value in required.items() if value is None), "published"
        )

    counts = Counter(
        classify_update(json_object(row.line))
        for row in tables.rows("update_lines")
        if row.line.strip(" \t")
    )
    for reason in ("unreadable_line", "no_id", "no_sender", "no_chat"):
        yield reason, counts[reason], counts.total(), counts["published"]


@rule
def corpus_schema_inference(tables):
    type_names = {
        str: "string",
        int: "integer",
        float: "fraction",
        bool: "boolean",
        dict: "object",
        list: "array",
    }
    fields = [
        item
        for row in tables.rows("corpus_lines")
        for item in (json_object(row.line) or {}).items()
    ]
    for field, items in group_by(fields, lambda item: item[0]).items():
        counts = Counter(type_names.get(type(value), "null") for _, value in items)
        types = counts.keys() - {"null"}
        merged_type = (
            min(types)
            if len(types) == 1 or types == {"fraction", "integer"}
            else "string"
        )
        yield from ((field, *item, merged_type) for item in counts.items())


@rule
def message_features(tables):
    for row in (row for row in tables.messages if row.message is not None):
        yield from (
            (row.archive_id, *item)
            for item in Counter(map(bucket, tokens(row.message))).items()
        )


@rule
def explain_message_sentiment(tables):
    for row in (row for row in tables.messages if row.message is not None):
        margin, sign = tables.margin(row.message), 1 if row.sentiment else -1
        ablations = {
            token: tables.margin(row.message, without=token)
            for token in tokens(row.message)
        }
        top_token = most_common(
            {
                token: -sign * score
                for token, score in ablations.items()
                if sign * score < sign * margin
            }
        )
        flips_prediction = top_token is not None and (ablations[top_token] > 0) != (
            margin > 0
        )
        yield row.archive_id, row.sentiment, margin, top_token, ablations.get(
            top_token
        ), flips_prediction


@rule
def saved_model_report(tables):
    for model in tables.models:
        correct = [
            row.label
            for row in tables.examples
            if (tables.margin(row.message, model) > 0) == row.label
        ]
        for label, examples in group_by(tables.examples, lambda row: row.label).items():
            error_rate = 1 - len(correct) / len(tables.examples)
            yield model, label, len(examples), correct.count(label), correct.count(
                label
            ) / len(examples), error_rate


@rule
def boosting_round_errors(tables):
    for model, num_trees in (
        (model, num_trees) for model in tables.models for num_trees in range(1, 31)
    ):
        pairs = [
            (example.label, tables.margin(example.message, model, num_trees))
            for example in tables.examples
        ]
        num_errors = sum((margin > 0) != label for label, margin in pairs)
        loss = sum(
            2 * math.log(1 + math.exp(-2 * (2 * label - 1) * margin))
            for label, margin in pairs
        )
        yield model, num_trees, len(pairs), num_errors, num_errors / len(
            pairs
        ), loss / len(pairs)


@rule
def prediction_sample(tables):
    for row in sorted(tables.examples, key=lambda row: row.post_id)[:100]:
        yield row.post_id, row.label, float(tables.margin(row.message) > 0), " ".join(
            tokens(row.message)
        )


@rule
def worst_mistakes(tables):
    misclassified = [
        example
        for example in tables.examples
        if (tables.margin(example.message) > 0) != example.label
    ]
    misclassified.sort(
        key=lambda example: (-abs(tables.margin(example.message)), example.post_id)
    )
    for label, examples in group_by(
        misclassified, lambda example: example.label
    ).items():
        for rank, example in enumerate(examples[:50], 1):
            yield label, rank, example.post_id, tables.margin(
                example.message
            ), example.message


@rule
def model_bucket_usage(tables):
    splits = [
        (node.bucket, tree.tree_no)
        for tree in tables.models["current"]
        for node in tree.nodes
    ]
    counts = tokens_by_bucket(tables)
    bucket_sets = [set(map(bucket, tokens(row.message))) for row in tables.examples]
    for bucket_id, bucket_splits in group_by(splits, lambda split: split[0]).items():
        if bucket_id is not None:
            labels = [
                row.label
                for row, buckets in zip(tables.examples, bucket_sets)
                if bucket_id in buckets
            ]
            positive_rate = ratio(sum(labels), len(labels))
            yield bucket_id, len(bucket_splits), len(set(bucket_splits)), len(
                labels
            ), positive_rate, most_common(counts[bucket_id])


@rule
def hash_collision_report(tables):
    for bucket_id, counts in enumerate(tokens_by_bucket(tables)):
        top_token = most_common(counts)
        yield bucket_id, len(counts), counts.total(), top_token, ratio(
            counts[top_token], counts.total()
        )


@rule
def label_word_leakage(tables):
    for label, examples in group_by(tables.examples, lambda row: row.label).items():
        for word in brute_force.LABEL_WORDS:
            before, after = (
                sum(word in normalize(row.message) for row in examples)
                for normalize in (str.lower, brute_force.cleaned)
            )
            yield word, label, len(examples), before, before / len(examples), after


@rule
def sentiment_top_tokens(tables):
    negative, positive = (
        Counter(
            token
            for row in tables.messages
            if row.sentiment == value
            for token in set(tokens(row.message)) - {""}
        )
        for value in (0, 1)
    )
    for sentiment, counts, other_counts in (
        ("positive", positive, negative),
        ("negative", negative, positive),
    ):
        rows = [
            (token, n, other_counts[token], (n + 1) / (other_counts[token] + 1))
            for token, n in counts.items()
            if n >= 5
        ]
        rows.sort(key=lambda row: (-row[3], -row[1], row[0]))
        yield from ((sentiment, rank, *row) for rank, row in enumerate(rows[:25], 1))


@rule
def chat_daily_sentiment(tables):
    valid_rows = [row for row in tables.messages if None not in (row.chat_id, row.day)]
    for (chat, day), rows in group_by(
        valid_rows, lambda row: (row.chat_id, row.day)
    ).items():
        trailing_week = [
            row
            for row in valid_rows
            if row.chat_id == chat and 0 <= (day - row.day).days < 7
        ]
        yield chat, day, len(rows), *summarize_sentiment(rows), summarize_sentiment(
            trailing_week
        )[2]


@rule
def most_negative_chats(tables):
    scored = [
        row
        for row in tables.messages
        if None not in (row.chat_id, row.day, row.message)
    ]
    for week_start, week_rows in group_by(
        scored, lambda row: row.day - timedelta(row.day.weekday())
    ).items():
        chats = [
            (chat, len(rows), summarize_sentiment(rows)[1])
            for chat, rows in group_by(week_rows, lambda row: row.chat_id).items()
        ]
        rows = [
            (chat, count, negatives, negatives / count)
            for chat, count, negatives in chats
            if count >= 10
        ]
        rows.sort(key=lambda row: (-row[3], -row[1], row[0]))
        yield from ((week_start, rank, *row) for rank, row in enumerate(rows[:10], 1))


@rule
def chat_language_mix(tables):
    valid_rows = [
        row for row in tables.messages if None not in (row.chat_id, row.message)
    ]
    for chat, rows in group_by(valid_rows, lambda row: row.chat_id).items():
        rows_by_lang = group_by(rows, lambda row: tables.language(row.message))
        primary_lang = most_common(
            {
                lang: len(group)
                for lang, group in rows_by_lang.items()
                if lang != "unknown"
            }
        )
        for lang, group in rows_by_lang.items():
            yield chat, lang, len(group), len(group) / len(rows), distinct(
                group, "from_username"
            ), lang == primary_lang


@rule
def language_sentiment_rollup(tables):
    groups = defaultdict(list)
    for row in tables.messages:
        lang = tables.language(row.message)
        chat_type = (
            "missing"
            if row.chat_id is None
            else "group" if row.chat_id.startswith("-") else "private"
        )
        for key in (
            (lang, chat_type),
            (lang, "all"),
            ("all", chat_type),
            ("all", "all"),
        ):
            groups[key].append(row)
    return (
        (*key, len(rows), distinct(rows, "chat_id"), *summarize_sentiment(rows))
        for key, rows in groups.items()
    )


@rule
def unknown_language_reasons(tables):
    def get_reason(row):
        word_list = words(row.message)
        return (
            ("no_known_gram", word_list[0][0])
            if word_list
            else ("no_text" if row.message is None else "no_words", "")
        )

    unknown = [
        row for row in tables.messages if tables.language(row.message) == "unknown"
    ]
    return (
        (*key, len(rows), distinct(rows, "chat_id"))
        for key, rows in group_by(unknown, get_reason).items()
    )


@rule
def language_confusion_matrix(tables):
    pairs = [
        (row.lang, tables.language(row.text))
        for row in tables.rows("language_samples")
        if row.lang is not None
    ]
    label_counts, pred_counts = map(Counter, zip(*pairs))
    return (
        (label, pred, n, n / label_counts[label], n / pred_counts[pred])
        for (label, pred), n in Counter(pairs).items()
    )


@rule
def language_accuracy_by_length(tables):
    samples = [
        row
        for row in tables.rows("language_samples")
        if row.text is not None and row.lang in tables.profiles
    ]
    for length_bucket, rows in group_by(
        samples, lambda row: 2 ** len(words(row.text)).bit_length() // 2
    ).items():
        predictions = [tables.language(row.text) for row in rows]
        correct = sum(row.lang == lang for row, lang in zip(rows, predictions))
        yield length_bucket, len(rows), correct, predictions.count(
            "unknown"
        ), correct / len(rows)


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(folder, seed=2)
    return Tables(folder)


def assert_matches_reference(spark, name, tables):
    expected = sort_rows(REFERENCE_IMPLEMENTATIONS[name](tables))
    assert expected
    assert to_sorted_rows(jobs.catalogue()[name](spark, tables.folder)) == [
        pytest.approx(row) for row in expected
    ]


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_matches_reference_on_edge_cases(spark, awkward, name):
    assert_matches_reference(spark, name, awkward)


@pytest.mark.parametrize(
    "name",
    ["explain_message_sentiment", "ingest_quarantine_report", "sentiment_top_tokens"],
)
def test_matches_reference_on_sample_data(spark, name):
    assert_matches_reference(spark, name, Tables(data_folder("sf0.001")))


def test_data_folder_raises_when_env_var_is_unset(monkeypatch):
    monkeypatch.delenv("TEST_DATA_DIR")
    with pytest.raises(RuntimeError, match="Set TEST_DATA_DIR"):
        data_folder("sf0.001")
