import random
from collections import Counter
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from chatlens.operators.enrichment import Enricher
from chatlens.operators.literals import create_literal_df
from chatlens.stores import archive, loads
from chatlens.stores.loads import AppendTable, KeyedTable
from tests import made_up
from tests.made_up import make_archive_row, make_chat_message
from tests.support import to_sorted_rows

SECONDS_PER_DAY = 86_400


def make_keyed_table(spark, path, **options):
    return KeyedTable(spark, str(path), "key int, value string", ["key"], **options)


def make_changes_df(spark, rows):
    return create_literal_df(spark, rows, "key int, value string, deleted boolean")


def messages(spark, *rows):
    return made_up.table(spark, "chat_messages", rows)


def test_append_is_idempotent_for_any_load_id(spark, tmp_path):
    for _ in range(2):
        table = AppendTable(spark, str(tmp_path / "a b"))
        for size, load_id in enumerate([0, "day/1 *", "50%"], start=1):
            table.append(load_id, spark.range(size))
    assert (table.read().count(), table.read("day/1 *").count()) == (6, 2)


def test_upserts_and_deletes_match_reference_dict_across_snapshots(spark, tmp_path):
    rng, expected = random.Random(1), {}
    for load_id in range(8):
        rows = [
            (key, f"v{load_id}", rng.random() < 0.3) for key in rng.sample(range(10), 5)
        ]
        make_keyed_table(spark, tmp_path, snapshot_every=3).upsert(
            load_id, make_changes_df(spark, rows)
        )
        expected |= {key: None if deleted else value for key, value, deleted in rows}
        assert to_sorted_rows(make_keyed_table(spark, tmp_path).read()) == sorted(
            item for item in expected.items() if item[1]
        )
    table = make_keyed_table(spark, tmp_path)
    assert table.has(0)
    assert (
        max(Counter(path.split("/")[-2] for path in table.read().inputFiles()).values())
        <= 3
    )
    assert len(list(tmp_path.rglob("*.parquet"))) == len(table.read().inputFiles())


def test_rewrites_only_buckets_due_for_compaction(spark, tmp_path, configure):
    configure(loads.TABLE_BUCKETS_KEY, "4")
    make_keyed_table(spark, tmp_path).upsert(
        0, make_changes_df(spark, [(key, "old", False) for key in range(40)])
    )
    files_before = set(make_keyed_table(spark, tmp_path).read().inputFiles())
    configure(loads.TABLE_BUCKETS_KEY, "7")
    make_keyed_table(spark, tmp_path, snapshot_every=1).upsert(
        1, make_changes_df(spark, [(0, "new", False)])
    )
    df = make_keyed_table(spark, tmp_path).read()
    assert to_sorted_rows(df) == [(0, "new"), *((key, "old") for key in range(1, 40))]
    assert (
        len(files_before),
        len(df.inputFiles()),
        len(files_before & set(df.inputFiles())),
    ) == (4, 4, 3)


def test_single_key_load_reads_only_matching_bucket(spark, tmp_path, monkeypatch):
    def make_edits_df(*ids):
        rows = [
            (
                update_id,
                None,
                make_chat_message("good", message_id=update_id % 100),
                None,
            )
            for update_id in ids
        ]
        return made_up.table(spark, "chat_updates", rows)

    table = archive.MessageTable(spark, str(tmp_path))
    opened_files = []
    read_files = AppendTable.read_files
    table.apply("many", make_edits_df(*range(100)), made_up.MODEL)
    with monkeypatch.context() as patch:
        patch.setattr(
            AppendTable,
            "read_files",
            lambda self, files: opened_files.extend(files) or read_files(self, files),
        )
        table.apply("one", make_edits_df(107), made_up.MODEL)
    assert len({file.part for file in opened_files}) == 1
    assert {file.path.split("/")[-5] for file in opened_files} == {
        "messages",
        "edit_ids",
    }
    assert to_sorted_rows(
        table.read().filter("edits > 1").select("message_id", "last_update_id")
    ) == [(7, 107)]


def make_log_rows(spark, start_id, num_rows, num_days):
    """Generate nearly incompressible rows of about 64 bytes, distributed round-robin across `num_days` days."""
    time_expr = (
        f"timestamp_ntz'2024-02-05 23:59:59' + make_dt_interval(int(id % {num_days}))"
    )
    return spark.range(start_id, start_id + num_rows, 1, 2).selectExpr(
        "id", f"{time_expr} log_time", "unhex(sha2(hex(id), 512)) text"
    )


def test_interrupted_load_leaves_table_unchanged(spark, tmp_path):
    make_keyed_table(spark, tmp_path).upsert(
        "one", make_changes_df(spark, [(1, "old", False)])
    )
    changes_df = make_changes_df(spark, [(1, "new", False)])
    with pytest.raises(PySparkException):
        make_keyed_table(spark, tmp_path).upsert(
            "two",
            changes_df.repartition(2).withColumn("value", F.raise_error("on purpose")),
        )
    # Simulate a load that moved its files into place but crashed before writing the _SUCCESS marker.
    writer = changes_df.withColumn("version", F.lit(8)).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.parquet(str(tmp_path / "load_no=9/load_id=two"))
    assert to_sorted_rows(make_keyed_table(spark, tmp_path).read()) == [(1, "old")]
    make_keyed_table(spark, tmp_path).upsert("two", changes_df)
    assert to_sorted_rows(make_keyed_table(spark, tmp_path).read()) == [(1, "new")]


def test_single_day_backfill_overwrites_only_that_partition(spark, tmp_path, enrich):
    arrivals = [
        SECONDS_PER_DAY - 1,
        SECONDS_PER_DAY,
        2 * SECONDS_PER_DAY - 1,
        2 * SECONDS_PER_DAY,
    ]
    df = messages(
        spark,
        *(
            make_archive_row(i, "ab", arrived=arrived)
            for i, arrived in enumerate(arrivals)
        ),
    )
    full_backfill_rows = to_sorted_rows(archive.backfill(df, enrich, str(tmp_path)))
    assert (
        to_sorted_rows(archive.backfill(df, enrich, str(tmp_path)))
        == full_backfill_rows
    )
    day = date(2024, 2, 6)
    result_df = archive.backfill(
        df, Enricher(made_up.ALWAYS_POSITIVE, enrich.detector), str(tmp_path), day, day
    )
    assert to_sorted_rows(result_df.select("archive_id", "sentiment")) == [
        (0, 0.0),
        (1, 1.0),
        (2, 1.0),
        (3, 0.0),
    ]
    assert len(list(tmp_path.glob("archive_day=*"))) == 3
    with pytest.raises(RuntimeError, match="Read 3 messages"):
        archive.backfill(df.filter("archive_id > 0"), enrich, str(tmp_path))


def test_backfill_prunes_partitions_outside_date_range(spark, tmp_path, enrich):
    df = messages(
        spark,
        make_archive_row(1, "ab"),
        make_archive_row(2, "ab", arrived=SECONDS_PER_DAY),
    )
    df.withColumn("archive_day", F.to_date("archived_at")).write.parquet(
        f"{tmp_path}/in", partitionBy="archive_day"
    )
    # This deliberately corrupt file fails the read unless its partition is pruned.
    (tmp_path / "in/archive_day=2024-02-05/broken.parquet").write_text("not Parquet")
    archive_df = spark.read.schema(df.schema).parquet(f"{tmp_path}/in")
    day = date(2024, 2, 6)
    assert to_sorted_rows(
        archive.backfill(archive_df, enrich, f"{tmp_path}/out", day, day).select(
            "archive_id"
        )
    ) == [(2,)]


def test_duplicate_envelopes_are_counted_but_not_rescored(
    spark, tmp_path, enrich, either_join
):
    first_df = messages(
        spark,
        make_archive_row(5, "ab"),
        make_archive_row(6, None),
        make_archive_row(7, "ab", sender=None),
    )
    second_df = messages(
        spark,
        make_archive_row(1, "ab", arrived=SECONDS_PER_DAY),
        make_archive_row(8, None),
        make_archive_row(9, "ab", sender=""),
    )
    archive.EnvelopeTable(spark, str(tmp_path)).add("first", first_df, enrich)
    table = archive.EnvelopeTable(spark, str(tmp_path))
    for load_id, load_df in (("second", second_df), ("first", first_df)):
        table.add(load_id, load_df, Enricher(made_up.ALWAYS_POSITIVE, enrich.detector))
    assert to_sorted_rows(table.read().drop("chat_id")) == [
        (1, 2, date(2024, 2, 6), "ab", "xa", 0.0),
        (6, 2, date(2024, 2, 5), None, "unknown", None),
        (7, 1, date(2024, 2, 5), "ab", "xa", 0.0),
        (9, 1, date(2024, 2, 5), "ab", "xa", 1.0),
    ]


def test_rescoring_keeps_every_row_and_logs_each_change_once(spark, tmp_path):
    df = messages(
        spark,
        make_archive_row(1, "good"),
        make_archive_row(2, "bad", chat=None),
        make_archive_row(3, None),
    )
    archive.ScoredArchive(spark, str(tmp_path)).create(df, made_up.MODEL)
    table = archive.ScoredArchive(spark, str(tmp_path))
    assert to_sorted_rows(table.update(made_up.ALWAYS_POSITIVE)) == [
        (2, None, 0.0, 1.0, 0.25)
    ]
    assert archive.ScoredArchive(spark, str(tmp_path)).model_name == "cheerful"
    assert to_sorted_rows(table.read().select("archive_id", "sentiment")) == [
        (1, 1.0),
        (2, 1.0),
        (3, None),
    ]
    assert to_sorted_rows(table.update(made_up.ALWAYS_POSITIVE)) == []
    assert to_sorted_rows(table.update(replace(made_up.MODEL, name="cheerful"))) == [
        (2, None, 1.0, 0.0, -1.0)
    ]
    assert len({path.parent for path in tmp_path.glob("messages/**/*.parquet")}) == 1


@pytest.mark.parametrize(
    "deliveries", [[[1, 2, 3, 4, 5, 6, 7]], [[3, 5, 7], [2, 3, 4], [1, 2, 2, 6]]]
)
def test_handles_out_of_order_and_duplicate_edits(spark, tmp_path, deliveries):
    updates = {
        1: (make_chat_message("good"), None),
        2: (None, make_chat_message("good too")),
        3: (None, make_chat_message("bad")),
        4: (None, make_chat_message("good", message_id=2)),
        5: (None, make_chat_message(None, message_id=2)),
        6: (
            make_chat_message("good", chat_id=None),
            make_chat_message("good", message_id=3),
        ),
        7: (make_chat_message("bad", message_id=4), None),
    }
    table = archive.MessageTable(spark, str(tmp_path))
    for load_id, ids in enumerate(deliveries):
        load_df = made_up.table(
            spark,
            "chat_updates",
            [(update_id, *updates[update_id], None) for update_id in ids],
        )
        table.apply(load_id, load_df, made_up.MODEL)
    assert to_sorted_rows(table.read()) == [
        (-7, 1, 3, "bad", 0.0, 2, 1.0),
        (-7, 2, 5, None, None, 2, None),
        (-7, 4, 7, "bad", 0.0, 0, 0.0),
    ]
