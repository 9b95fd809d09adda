"""Synthetic edge-case tables with ties, nulls, empty strings, extreme dates and malformed values."""

import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from chatlens.sources.tables import table_path
from tests.made_up import START, START_SECONDS
from tests.support import data_folder

# The last two sort differently by code point than by UTF-16 code unit.
NAMES = [None, "", " ", "-", "-1", "1", "all", "\N{REPLACEMENT CHARACTER}", "😀"]
EDGE_CASE_TEXTS = [
    None,
    "",
    "  ",
    "добре",
    "добре погано",
    "допоганобре :(",
    " a  b ",
    "123",
    "ქა",
    "か・ 𝐯",
    '"\\\r\n\t',
]
DATES = [
    None,
    "",
    "0",
    "1",
    "899",
    "1801",
    "007",
    "9999999999",
    "17070912000",
    "12\n",
    "-5",
]
LABELS = [
    None,
    "",
    "true",
    "true",
    "false",
    "false",
    "TRUE",
    "untrue",
    "true/false",
    "true ",
]
# The last timestamp falls in a DST gap in the test session's time zone.
TIMES = [
    START,
    START - timedelta(microseconds=1),
    datetime(1969, 12, 31, 12),
    datetime(2024, 3, 10, 2, 30),
]


def write_edge_case_tables(data_dir: str, seed: int = 1) -> None:
    rng = random.Random(seed)
    choice = rng.choice

    def read_sample(name):
        return pq.read_table(table_path(data_folder("sf0.001"), name))

    texts = (
        EDGE_CASE_TEXTS
        + read_sample("labelled_posts")["message"].to_pylist()[:12]
        + [":( ((( 😞"] * 6
    )

    def random_date():
        return choice(
            [
                choice(DATES),
                str(START_SECONDS + 900 * rng.randrange(-8, 8) + choice([0, 1])),
            ]
        )

    def random_envelope():
        fields = (
            "message",
            "user_full_name",
            "from_username",
            "date",
            "chat_title",
            "chat_name",
            "chat_id",
        )
        return dict(
            zip(
                fields,
                (
                    choice(texts),
                    choice(NAMES),
                    choice(NAMES),
                    random_date(),
                    *rng.choices(NAMES, k=3),
                ),
            )
        )

    def to_fuzzed_json(fields):
        text = json.dumps(
            {key: value for key, value in fields.items() if rng.random() < 0.9}
        )
        return choice(
            [text] * 12
            + [
                f" {text}\t",
                f"{text} x",
                f"[{text}]",
                text[: rng.randrange(30)],
                "",
                " ",
                "null",
            ]
        )

    def random_chat_message():
        sender = {
            "first_name": choice(NAMES),
            "last_name": choice(NAMES),
            "username": choice(NAMES),
        }
        chat = {
            "id": choice([None, -1, 0, 2**62]),
            "title": choice(NAMES),
            "chat_name": choice(NAMES),
        }
        body = {
            "message_id": choice([None, *range(12)]),
            "text": choice(texts),
            "date": choice([None, -1, START_SECONDS]),
        }
        return choice(
            [
                None,
                body
                | {
                    "from": choice([None, sender, sender, {}]),
                    "chat": choice([None, chat, chat, {}]),
                },
            ]
        )

    def random_record_value():
        fields = random_envelope() | choice(
            [{}] * 6 + [{"message": [1, {"a": None}]}, {"date": 0}, {"chat_id": False}]
        )
        return choice(
            [to_fuzzed_json(fields).encode()] * 15 + [None, b'{"message": "\xc3"}']
        )

    def random_vector_line():
        entries = rng.choices(
            ["0", "0.0", "-0", "1", ".5", "2e0", "-1."],
            [60, 9, 1, 1, 1, 1, 1],
            k=choice([2000, 3]),
        )
        line = " ".join(entries)
        return choice(
            [line] * 4
            + [f"{line}  ", f" {line}", f"{line} 1e999", f"{line}\n", "", " ", None]
        )

    envelopes = [random_envelope() for _ in range(300)]
    updates = [
        (i, random_chat_message(), random_chat_message(), random_chat_message())
        for i in range(-50, 150)
    ]
    mixed_type_labels = [None, 1, 2.5, "1", True, [], {}]
    tables = {
        "chat_messages": [
            (i, *choice(envelopes).values(), choice(TIMES))
            for i in rng.sample(range(-900, 900), 600)
        ],
        "topic_records": [
            (
                i // 2,
                i % 2,
                choice(["chat-messages"] * 5 + [""]),
                key,
                random_record_value(),
                choice(TIMES),
            )
            for i in rng.sample(range(900), 300)
            for key in [choice([None, b"", bytes([rng.randrange(256)])])]
        ],
        "chat_updates": rng.choices(updates, k=300),
        "corpus_lines": [
            (
                i,
                "export.json",
                to_fuzzed_json(
                    {
                        "message": choice(texts),
                        "isPositive": choice(LABELS + mixed_type_labels),
                        "n": i / 2,
                    }
                ),
            )
            for i in range(200)
        ],
        "labelled_posts": [
            (i, choice(texts), choice(LABELS))
            for i in rng.sample(range(-900, 900), 300)
        ],
        "language_samples": [
            (i, choice([None, "", "uk", "UK", "en", "a/b"]), choice(texts))
            for i in range(-30, 30)
        ],
        "vector_lines": [(i, random_vector_line()) for i in range(40)],
        "update_lines": [
            (
                i,
                "landed.json",
                to_fuzzed_json(
                    dict(zip(read_sample("chat_updates").column_names, update))
                ),
            )
            for i, update in enumerate(updates)
        ],
    }
    for name, rows in tables.items():
        schema = read_sample(name).schema
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, table_path(data_dir, name))
    for name in ("language_profiles", "model_trees"):
        pq.write_table(read_sample(name), table_path(data_dir, name))
