"""Streaming tests that use synthetic chat messages and malformed records."""

import json
import random
from dataclasses import replace
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from chatlens.operators.envelopes import decode
from chatlens.operators.language import LanguageDetector
from chatlens.plans.scoring_sql import ENRICH_TOPIC_RECORDS_SQL
from chatlens.sources.deliveries import (
    Backlog,
    split_into_loads,
    stage_loads,
    stream_backlog,
    prepare_table_backlog,
)
from chatlens.sources.tables import table_path
from chatlens.sources.topics import FolderTopic
from chatlens.stores.loads import AppendTable, KeyedTable
from chatlens.streaming import aggregates, ingest, replays, sessions
from chatlens.streaming.running import STATE_STORE_PROVIDER_KEY, start_foreach_batch
from chatlens.workspace import get_checkpoint_root
from tests import made_up
from tests.made_up import START_SECONDS, make_archive_row, make_chat_message, record
from tests.support import assert_same_rows, data_folder, to_sorted_rows, run_sql


class StreamHarness:
    """Provide a landing directory for test input and an output path for the streaming query."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.landing = base_dir / "landing"
        self.landing.mkdir()
        self.output = str(base_dir / "output")

    def deliver(self, table_name, rows):
        made_up.table(self.spark, table_name, rows).coalesce(2).write.parquet(
            str(self.landing), "append"
        )

    def records(self, *rows):
        if rows:
            self.deliver("topic_records", rows)
        return FolderTopic(str(self.landing)).subscribe(self.spark)

    def messages(self, *rows):
        if rows:
            self.deliver("chat_messages", rows)
        return stream_backlog(self.spark, "chat_messages", Backlog(str(self.landing)))

    def lines(self, *lines):
        if lines:
            temp_file = self.landing / ".arriving"
            temp_file.write_text(
                "\n".join(
                    line if isinstance(line, str) else json.dumps(line)
                    for line in lines
                )
            )
            temp_file.rename(self.landing / f"{len(list(self.landing.iterdir()))}.json")
        return str(self.landing)

    def updates(self, *lines):
        return ingest.read_updates(self.spark, self.lines(*lines))


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


@pytest.fixture
def crash_after_upsert(monkeypatch):
    """Run a streaming query that fails after upserting a batch but before committing it to the checkpoint."""

    def run(start_query):
        original_upsert = KeyedTable.upsert
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="on purpose"
        ):
            patch.setattr(
                KeyedTable, "upsert", lambda *args: crash(original_upsert(*args))
            )
            start_query().awaitTermination()

    return run


def crash(*_):
    raise RuntimeError("failing on purpose")


def list_scratch_files(spark):
    return {
        path
        for path in Path(get_checkpoint_root(spark).removeprefix("file:")).rglob("*")
        if path.is_file()
    }


def get_state_store_metrics(query):
    """Wait for the query to finish, then return each state store's row count and whether it uses RocksDB."""
    query.awaitTermination()
    state_operators = query.lastProgress.stateOperators
    return [
        (op.numRowsTotal, any("rocksdb" in name for name in op.customMetrics))
        for op in state_operators
    ]


def update(update_id, text, **overrides):
    return {"update_id": update_id, "message": make_chat_message(text, **overrides)}


def test_ingest_quarantines_invalid_updates(spark, feed, tmp_path):
    valid = json.dumps(update(1, "a"))
    malformed = [
        valid + valid,
        f"{valid} x",
        f"[{valid}]",
        valid.replace('"', "'"),
        valid[:20],
        "null",
    ]
    malformed += [json.dumps(update("1", "a")), json.dumps(update(1, "a", chat=7))]
    expected = dict.fromkeys(malformed, "unreadable_line") | {
        " {} ": "no_id",
        json.dumps(update(3, "c", **{"from": None})): "no_sender",
        json.dumps(update(2, "b", chat=None)): "no_chat",
    }
    lines = [
        valid,
        valid,
        " \t",
        {"update_id": 4, "edited_message": make_chat_message("d")},
        *expected,
    ]
    topic = FolderTopic(str(tmp_path / "topic"))
    ingest.start_ingest(feed.updates(*lines), topic, feed.output).awaitTermination()
    assert to_sorted_rows(topic.read(spark).select("key")) == [(b"update-1",)] * 2
    quarantined_df = FolderTopic(
        topic.path, topic.name + ingest.QUARANTINE_SUFFIX
    ).read(spark)
    quarantine_entries = [json.loads(row.value) for row in quarantined_df.collect()]
    assert sorted(
        (entry["update"], entry["reason"]) for entry in quarantine_entries
    ) == sorted(expected.items())
    with pytest.raises(RuntimeError, match="Read 14 lines, but can account for 13"):
        ingest.quarantine_report(
            ingest.parse_updates(spark.read.text(feed.lines())),
            topic.read(spark).limit(1),
            quarantined_df,
        )


def test_ingest_deduplicates_updates_across_restarts(spark, feed, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    first_batch = [
        update(1, "a"),
        update(1, "a"),
        update(2, None),
        '{"update_id": 3, "message": 7}',
    ]

    def start_query(*lines):
        return ingest.start_ingest(
            feed.updates(*lines), topic, feed.output, drop_redeliveries=True
        )

    assert get_state_store_metrics(start_query(*first_batch)) == [(3, True)]
    assert get_state_store_metrics(start_query(update(3, "c"), update(1, "a"))) == [
        (4, True)
    ]
    start_query().awaitTermination()
    assert spark.conf.get(STATE_STORE_PROVIDER_KEY, None) is None
    assert to_sorted_rows(topic.read(spark).select("key")) == [
        (b"update-1",),
        (b"update-2",),
        (b"update-3",),
    ]


def test_configured_state_store_provider_is_respected(spark, feed, configure):
    configure(
        STATE_STORE_PROVIDER_KEY,
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider",
    )
    query = aggregates.start_scoreboard(
        feed.messages(make_archive_row(1, "good")), made_up.MODEL, feed.output
    )
    assert get_state_store_metrics(query) == [(1, False)]


def test_hourly_counts_include_rows_at_most_one_day_late(
    spark, feed, enrich, crash_after_upsert
):
    def make_record(offset, text, event_seconds, logged_seconds):
        return record(
            offset,
            {"message": text, "date": START_SECONDS + event_seconds},
            logged=logged_seconds,
        )

    def start_query(*rows):
        return aggregates.start_hourly_counts(feed.records(*rows), enrich, feed.output)

    start_query(
        make_record(1, "ab", 0, 0),
        make_record(2, None, 900_000, 0),
        record(3, {"date": "soon"}),
    ).awaitTermination()
    crash_after_upsert(
        lambda: start_query(
            make_record(4, "ab good", 3_599, 89_999),
            make_record(5, "ab", 0, 86_400.000001),
        )
    )
    start_query().awaitTermination()
    assert to_sorted_rows(aggregates.hourly_table(spark, feed.output).read()) == [
        (START_SECONDS, "xa", 2, 1, 1),
        (START_SECONDS + 900_000, "unknown", 1, 0, 0),
    ]
    rejected_df = (
        aggregates.set_aside_table(spark, feed.output)
        .read()
        .select("log_offset", "reason")
    )
    assert to_sorted_rows(rejected_df) == [(3, "undated"), (5, "late")]


def test_late_rows_retract_alerts(spark, feed):
    def run_and_get_alerts(*rows):
        aggregates.start_negative_alerts(
            feed.messages(*rows), made_up.MODEL, feed.output
        ).awaitTermination()
        alerts = to_sorted_rows(aggregates.alerts_table(spark, feed.output).read())
        return [
            (window_start - START_SECONDS, *counts)
            for _, window_start, *counts in alerts
        ]

    texts = ["bad", "bad", "bad", "good", "good", None]
    first_batch = [
        make_archive_row(i, text, sent=3_600) for i, text in enumerate(texts)
    ]
    assert run_and_get_alerts(
        *first_batch, make_archive_row(8, "bad", sent=9_000_000)
    ) == [(start, 5, 3) for start in (900, 1_800, 2_700, 3_600)]
    assert run_and_get_alerts(make_archive_row(9, "good", sent=3_599)) == [
        (3_600, 5, 3)
    ]
    assert run_and_get_alerts(
        *(make_archive_row(i, "good", chat="2") for i in range(10, 15))
    ) == [(3_600, 5, 3)]
    assert (
        AppendTable(spark, f"{feed.output}/alerts").read().filter("deleted").count()
        == 3
    )


def test_scoreboard_is_idempotent_on_batch_replay(spark, feed, crash_after_upsert):
    def start_query(*rows):
        return aggregates.start_scoreboard(
            feed.messages(*rows), made_up.MODEL, feed.output
        )

    start_query(
        make_archive_row(3, None, title=None, arrived=9),
        make_archive_row(1, "good", chat="2"),
    ).awaitTermination()
    crash_after_upsert(
        lambda: start_query(
            make_archive_row(2, "good", arrived=9),
            make_archive_row(4, "bad", chat=None),
        )
    )
    start_query(make_archive_row(5, "bad", arrived=8)).awaitTermination()
    assert to_sorted_rows(aggregates.scoreboard_table(spark, feed.output).read()) == [
        ("1", 3, 1, 1, 3, None, None),
        ("2", 1, 1, 0, 1, "Room", 1.0),
    ]


def test_late_row_merges_two_sessions(spark, feed, crash_after_upsert):
    def start_query(*rows):
        return sessions.start_sessions(feed.messages(*rows), made_up.MODEL, feed.output)

    start_query(
        make_archive_row(1, None, sent=0),
        make_archive_row(2, "bad", sent=3_600),
        make_archive_row(3, "bad", sent=5_401),
    ).awaitTermination()
    assert sessions.read_sessions(spark, feed.output).count() == 3
    crash_after_upsert(
        lambda: start_query(
            make_archive_row(4, "good", sent=1_800), make_archive_row(5, "bad", sent="")
        )
    )
    start_query().awaitTermination()
    assert to_sorted_rows(sessions.read_sessions(spark, feed.output)) == [
        ("1", START_SECONDS, START_SECONDS + 3_600, 3, 1, 1.0, 0.0),
        ("1", START_SECONDS + 5_401, START_SECONDS + 5_401, 1, 1, 0.0, 0.0),
    ]


def test_sessions_from_out_of_order_batches_match_reference_implementation(
    spark, feed, either_join
):
    rng = random.Random(7)
    rows = [
        (
            rng.choice("12"),
            600 * rng.randrange(200),
            i,
            rng.choice(["good", "bad", None]),
        )
        for i in range(150)
    ]
    for batch in (rows[:50], rows[50:100], rows[100:]):
        archive_rows = [
            make_archive_row(archive_id, text, chat, sent)
            for chat, sent, archive_id, text in batch
        ]
        sessions.start_sessions(
            feed.messages(*archive_rows), made_up.MODEL, feed.output
        ).awaitTermination()

    rows.sort()
    boundaries = [
        i
        for i, (a, b) in enumerate(pairwise(rows), start=1)
        if a[0] != b[0] or b[1] - a[1] > 1_800
    ]
    expected = []
    for start, end in pairwise([0, *boundaries, len(rows)]):
        sentiments = [float(row[3] == "good") for row in rows[start:end] if row[3]] or [
            None
        ]
        time_range = (START_SECONDS + rows[start][1], START_SECONDS + rows[end - 1][1])
        expected.append(
            (
                rows[start][0],
                *time_range,
                end - start,
                sentiments.count(0.0),
                sentiments[0],
                sentiments[-1],
            )
        )
    assert to_sorted_rows(sessions.read_sessions(spark, feed.output)) == expected


def test_language_detector_labels_stream_regardless_of_profile_size(
    spark, feed, either_join
):
    detector = LanguageDetector(made_up.profiles(spark))
    files_before = list_scratch_files(spark)
    output_rows = []
    labelled_df = detector.label(
        feed.messages(
            make_archive_row(1, "ab"),
            make_archive_row(2, "cd"),
            make_archive_row(3, "?"),
        )
    ).select("lang")
    start_foreach_batch(
        labelled_df,
        lambda batch_df, _: output_rows.extend(to_sorted_rows(batch_df)),
        feed.output,
        False,
    ).awaitTermination()
    assert output_rows == [("unknown",), ("xa",), ("xb",)]
    assert list_scratch_files(spark) == files_before


def test_stage_loads_scans_source_twice_regardless_of_load_count(spark, tmp_path):
    rows_scanned = spark.sparkContext.accumulator(0)
    counting_udf = F.arrow_udf(
        lambda ids: rows_scanned.add(len(ids)) or ids, "bigint"
    ).asNondeterministic()
    loads = stage_loads(
        spark.range(60).select(counting_udf("id").alias("id")),
        "id",
        12,
        str(tmp_path / "loads"),
    )
    assert [row for load_df in loads for row in to_sorted_rows(load_df)] == [
        (i,) for i in range(60)
    ]
    assert rows_scanned.value == 2 * 60


def test_restart_after_crash_does_not_lose_or_duplicate_rows(spark):
    data_dir = data_folder("sf0.01")
    result_df = replays.score_stream_restart(spark, data_dir)
    assert to_sorted_rows(result_df.select("run_no").distinct()) == [(1,), (2,)]
    labelled_df = result_df.drop("run_no")
    assert_same_rows(
        labelled_df,
        run_sql(ENRICH_TOPIC_RECORDS_SQL, data_dir).select(labelled_df.columns),
    )


def test_replay_rejects_previously_used_output_directory(spark, tmp_path):
    (tmp_path / "checkpoint").mkdir()
    with pytest.raises(FileExistsError, match="needs a new folder"):
        replays.ingest_updates_stream(spark, data_folder("sf0.001"), str(tmp_path))


def test_split_into_loads_assigns_each_row_once_with_tied_timestamps(spark):
    df = made_up.table(
        spark,
        "chat_messages",
        [make_archive_row(i, "a", arrived=i // 8 / 1e6) for i in range(12)],
    )
    ids_per_load = [
        [row.archive_id for row in load_df.collect()]
        for load_df in split_into_loads(df, "archived_at", 3)
    ]
    assert [archive_id for ids in ids_per_load for archive_id in ids] == list(range(12))


def test_multi_file_table_is_streamed_without_staging(spark, tmp_path):
    df = made_up.table(
        spark, "chat_messages", [make_archive_row(i, "a") for i in range(60)]
    )
    df.repartition(6, "archive_id").write.parquet(table_path(tmp_path, "chat_messages"))
    assert prepare_table_backlog(spark, str(tmp_path), "chat_messages", 2) == (
        table_path(tmp_path, "chat_messages"),
        3,
    )
