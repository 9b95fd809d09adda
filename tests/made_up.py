"""Test data builders. All people, chats and texts here and in the tests that use them are synthetic."""

import json
from datetime import datetime, timedelta

from chatlens.functions.trees import Node, Tree
from chatlens.operators.literals import create_literal_df
from chatlens.operators.sentiment import SentimentModel
from chatlens.sources.tables import SCHEMAS

START = datetime(2024, 2, 5)
START_SECONDS = 1_707_091_200
GOOD_BUCKET = 168

# Predicts positive if and only if the text contains the token "good".
MODEL = SentimentModel(
    "good",
    (
        Tree(
            1.0,
            (
                Node(1, GOOD_BUCKET, 0.5, 2, 3),
                Node(2, prediction=-1.0),
                Node(3, prediction=1.0),
            ),
        ),
    ),
)
ALWAYS_POSITIVE = SentimentModel("cheerful", (Tree(1.0, (Node(1, prediction=0.25),)),))


def profiles(spark):
    """Build n-gram profiles for two languages: ``xa`` from the word "ab" and ``xb`` from "cd"."""
    rows = [
        (lang, gram, len(gram), 1, 3 if len(gram) == 2 else 2)
        for lang, (x, y) in (("xa", "ab"), ("xb", "cd"))
        for gram in (x, y, f" {x}", x + y, f"{y} ", f" {x}{y}", f"{x}{y} ")
    ]
    return create_literal_df(
        spark, rows, "lang string, gram string, n int, gram_count bigint, total bigint"
    )


def table(spark, name, rows):
    return create_literal_df(spark, list(rows), SCHEMAS[name])


def make_table_with_ids(spark, name, rows):
    """Create a table from the rows, prepending a sequential ID starting at 1."""
    return table(
        spark, name, ((row_id, *row) for row_id, row in enumerate(rows, start=1))
    )


def texts(spark, values):
    return create_literal_df(
        spark, list(enumerate(values)), "id bigint, message string"
    )


def make_archive_row(
    archive_id,
    text,
    chat="1",
    sent=0,
    sender="ann",
    name="Ann Example",
    title="Room",
    arrived=0,
):
    """Build an archive row. ``sent`` and ``arrived`` are seconds after ``START``; a string ``sent`` is used as is."""
    date = str(START_SECONDS + sent) if isinstance(sent, int) else sent
    return (
        archive_id,
        text,
        name,
        sender,
        date,
        title,
        "room",
        chat,
        START + timedelta(seconds=arrived),
    )


def record(offset, value, key=None, logged=0, partition=0, topic="chat-messages"):
    """Build a log record. A dict ``value`` is serialized as JSON, and ``logged`` is seconds after ``START``."""
    value = json.dumps(value).encode() if isinstance(value, dict) else value
    return offset, partition, key, value, START + timedelta(seconds=logged), topic


def make_chat_message(text, message_id=1, chat_id=-7, **overrides):
    """Build the message struct of a chat update."""
    return {
        "message_id": message_id,
        "text": text,
        "date": START_SECONDS,
        "from": {
            "id": 1,
            "first_name": "Ann",
            "last_name": "Example",
            "username": "ann",
        },
        "chat": {"id": chat_id, "title": "Room", "chat_name": "room"},
    } | overrides
