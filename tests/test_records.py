"""All names, messages and malformed records in these tests are synthetic."""

from datetime import datetime

from pyspark.sql import functions as F

from chatlens.operators import envelopes, updates
from chatlens.plans.records import publish_archive
from chatlens.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_columns,
    open_topic,
)
from tests import made_up
from tests.made_up import make_chat_message, record
from tests.support import to_sorted_rows


def test_flatten_uses_fallbacks_for_missing_names_and_chat_fields(spark):
    messages = [
        make_chat_message("a"),
        make_chat_message(None, chat={"id": 5, "title": "", "chat_name": ""}),
        make_chat_message(
            "c", chat={"title": " "}, **{"from": {"first_name": "Bo", "last_name": ""}}
        ),
        make_chat_message("d", chat={}, **{"from": {"last_name": "Sample"}}),
        make_chat_message("no chat", chat=None),
        make_chat_message("no sender", **{"from": None}),
        None,
    ]
    updates_df = made_up.make_table_with_ids(
        spark, "chat_updates", [(message, None, None) for message in messages]
    )
    assert to_sorted_rows(updates.flatten(updates_df).drop("date")) == [
        (1, "a", "Ann Example", "ann", "Room", "room", -7),
        (2, None, "Ann Example", "ann", "Ann Example", "ann", 5),
        (3, "c", "Bo ", None, " ", None, None),
        (4, "d", "undefined Sample", None, "undefined Sample", None, None),
    ]
    assert (
        updates.flatten(updates_df, missing_name=None)
        .filter("update_id = 4")
        .first()
        .user_full_name
        == "Sample"
    )


def test_decode_assigns_one_status_per_record(spark):
    values = [
        {"message": 17, "date": 5},
        {"date": 1},
        None,
        b"",
        b" ",
        b'{"message": "\xff"}',
        b'{"date": 1, "mess',
    ]
    records_df = made_up.table(
        spark,
        "topic_records",
        [record(offset, value) for offset, value in enumerate(values)],
    )
    decoded_df = envelopes.decode(records_df).select(
        "log_offset", "status", "message", "date"
    )
    assert [row[1:] for row in to_sorted_rows(decoded_df)] == [
        ("ok", "17", "5"),
        ("no_text", None, "1"),
        *[("empty", None, None)] * 2,
        *[("malformed", None, None)] * 3,
    ]


def test_publish_and_decode_round_trip(spark, tmp_path):
    texts = [
        '"\\/\b\f\n\r\t',
        "\x00\x1f\x7f\N{LINE SEPARATOR}😀",
        "",
        None,
        '{"a": 1.50}',
    ]
    rows = [made_up.make_archive_row(i, text) for i, text in enumerate(texts)] + [
        (-9, *[None] * 7, made_up.START)
    ]
    messages_df = made_up.table(spark, "chat_messages", rows)
    topic = FolderTopic(str(tmp_path))
    publish_archive(messages_df, topic)

    published_df = envelopes.cast_records_to_text(
        topic.read(spark), "archive", "archive_id"
    )
    values = dict(to_sorted_rows(published_df.select("archive_id", "value")))
    assert values[-9] == "{}"
    assert values[0].startswith(
        r'{"message":"\"\\/\b\f\n\r\t","user_full_name":"Ann Example",'
    )
    assert "\x7f\N{LINE SEPARATOR}😀" in values[1]
    decoded_df = envelopes.decode(published_df).select(
        "archive_id", *envelopes.ENVELOPE_FIELDS
    )
    assert to_sorted_rows(decoded_df) == to_sorted_rows(messages_df.drop("archived_at"))
    assert all(
        path.name.endswith(".gz.parquet") for path in tmp_path.rglob("*.parquet")
    )


def test_broker_address_determines_topic_type():
    assert open_topic("/topics", "chats", 4) == FolderTopic("/topics", "chats", 4)
    topic = open_topic(
        "kafka://one.example:9092,two.example:9092", "chats", 1_000, from_latest=True
    )
    assert topic == KafkaTopic(
        "one.example:9092,two.example:9092", "chats", "latest", 1_000
    )
    expected = {
        "subscribe": "chats",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "1000",
    }
    assert expected.items() <= topic.source_options().items()
    assert topic.sink_options() == {
        "kafka.bootstrap.servers": topic.servers,
        "kafka.compression.type": "gzip",
    }


def test_client_options_apply_to_kafka_source_and_sink():
    topic = open_topic(
        "kafka://one.example:9092",
        client_options={"retries": 2, "compression.type": "zstd"},
    )
    expected = {"kafka.retries": "2", "kafka.compression.type": "zstd"}.items()
    assert (
        expected <= topic.source_options().items()
        and expected <= topic.sink_options().items()
    )
    assert "retries" not in repr(topic)


def test_converts_kafka_rows_to_records_with_utc_timestamps(spark):
    kafka_df = spark.createDataFrame(
        [(b"k", b"{}", "chats", 3, 17)],
        "key binary, value binary, topic string, partition int, offset bigint",
    ).withColumn("timestamp", F.timestamp_millis(F.lit(1_730_626_200_001)))
    expected = ("chats", 3, 17, b"k", b"{}", datetime(2024, 11, 3, 9, 30, 0, 1_000))
    assert to_sorted_rows(from_kafka_columns(kafka_df)) == [expected]
