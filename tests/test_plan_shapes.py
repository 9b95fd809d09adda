"""Check physical plans for large inputs, simulated by giving each table one file per core."""

import io
import pickle
import re
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from chatlens import jobs, workspace
from chatlens.functions.trees import build_margin_function
from chatlens.operators.joins import BROADCAST_SETTING, lookup_join, salted_lookup_join
from chatlens.operators.profiles import flag_frequent_ngrams
from chatlens.sources.tables import SCHEMAS
from tests import made_up
from tests.support import data_folder

MAP_ONLY_JOBS = """clean_text tokenize_posts flatten_updates decode_envelopes score_messages score_vector_lines detect_language
language_candidates enrich_topic_records class_balance prediction_sample example_previews
explain_message_sentiment""".split()
REPORT_JOBS = """approx_delivery_lag unknown_language_reasons language_confusion_matrix saved_model_report
boosting_round_errors worst_mistakes model_bucket_usage feature_drift sentiment_top_tokens chat_daily_sentiment
most_negative_chats sender_summary chat_language_mix language_sentiment_rollup unseen_token_rate
cross_validate_language_profiles""".split()


@pytest.fixture(scope="module")
def many_files(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("many_files")
    for name in (*SCHEMAS, "model_trees"):
        table = pq.read_table(f"{data_folder('sf0.001')}/{name}.parquet")
        (folder / f"{name}.parquet").mkdir()
        for part in range(spark.sparkContext.defaultParallelism):
            pq.write_table(
                table if part == 0 else table.slice(0, 0),
                folder / f"{name}.parquet/{part}.parquet",
            )
    return str(folder)


def capture_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("name", MAP_ONLY_JOBS + REPORT_JOBS)
def test_plan_avoids_recomputation_and_single_partition_shuffles(
    spark, many_files, capsys, name
):
    plan = capture_plan(jobs.catalogue()[name](spark, many_files), capsys)
    assert plan.count("ArrowEvalPython") <= 1
    assert sum("from_json" in line for line in plan.splitlines()) <= 1
    assert not re.search(
        "BatchEvalPython|CartesianProduct|NestedLoopJoin|SinglePartition", plan
    )
    assert ("Exchange" in plan) == (name in REPORT_JOBS)


@pytest.mark.parametrize("name", ["sentiment_top_tokens", "most_negative_chats"])
def test_rankings_apply_window_group_limit_before_shuffle(
    spark, many_files, capsys, name
):
    assert re.search(
        "WindowGroupLimit .* Partial",
        capture_plan(jobs.catalogue()[name](spark, many_files), capsys),
    )


def test_scans_prune_columns_and_push_down_filters(spark, many_files, capsys):
    catalogue = jobs.catalogue()
    assert "struct<archive_id:bigint,message:string>" in capture_plan(
        catalogue["score_messages"](spark, many_files), capsys
    )
    assert "EqualTo(topic,chat-messages)" in capture_plan(
        catalogue["enrich_topic_records"](spark, many_files), capsys
    )


def test_sender_summary_does_not_shuffle_message_text(spark, many_files, capsys):
    jobs.catalogue()["sender_summary"](spark, many_files).explain("formatted")
    exchanges = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert len(exchanges) == 4 and not any(
        "message#" in columns for columns in exchanges
    )


def test_profile_pruning_avoids_hash_partitioning_by_language(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "hashpartitioning" not in capture_plan(
        flag_frequent_ngrams(made_up.profiles(spark)), capsys
    )


def test_lookup_table_is_broadcast_only_within_threshold(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = spark.range(10)
    lookup_df = spark.range(1_000).withColumn("value", F.lit("x"))
    assert "BroadcastHashJoin" in capture_plan(
        lookup_join(df, lookup_df, "id", F.col("id")), capsys
    )
    configure(BROADCAST_SETTING, "10000")
    assert "Broadcast" not in capture_plan(
        lookup_join(df, lookup_df, "id", F.col("id")), capsys
    )


def test_salted_join_distributes_skewed_key_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(20_000).withColumn(
        "key", F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id"))
    )
    lookup_df = spark.range(100).select(
        F.col("id").alias("key"), F.lit(True).alias("found")
    )
    joined_df = salted_lookup_join(skewed_df, lookup_df, "key", F.col("id"))
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("rows"), F.count("found"))
        .collect()
    )
    assert (
        sum(row[1] for row in partition_counts),
        sum(row[2] for row in partition_counts),
    ) == (20_000, 18_010)
    assert max(row.rows for row in partition_counts) < 6_000


def test_scoring_udf_deserializes_without_package_on_executors(spark):
    serialized_udf = cloudpickle.dumps(
        build_margin_function(made_up.MODEL.trees, 2_000).func
    )

    class RestrictedUnpickler(pickle.Unpickler):
        def find_class(self, module, name):
            assert not module.startswith("chatlens")
            return super().find_class(module, name)

    assert callable(RestrictedUnpickler(io.BytesIO(serialized_udf)).load())


def test_scratch_paths_use_shared_checkpoint_dir(spark):
    assert workspace.new_scratch_path(spark, "job").startswith(
        workspace.get_checkpoint_root(spark)
    )
    assert workspace.new_scratch_path(spark, "job") != workspace.new_scratch_path(
        spark, "job"
    )
    yarn_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    configured_session = SimpleNamespace(
        sparkContext=yarn_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert workspace.get_checkpoint_root(configured_session) == "hdfs:///shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_root(
            SimpleNamespace(sparkContext=yarn_context, conf={})
        )


def test_overlapping_defaults_persist_until_last_exit_and_preserve_session_config(
    spark, configure
):
    configure("spark.chatlens.chosen", "by the caller")
    defaults = dict.fromkeys(
        ["spark.chatlens.chosen", "spark.chatlens.open"], "default"
    )
    first_context, second_context = (
        workspace.default_settings(spark, defaults) for _ in range(2)
    )
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert [spark.conf.get(key) for key in defaults] == ["by the caller", "default"]
    assert [spark.conf.get(key, None) for key in defaults] == ["by the caller", None]
