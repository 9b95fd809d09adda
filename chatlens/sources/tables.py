"""The service's Parquet tables, each stored as ``<data_dir>/<name>.parquet`` (a file or a directory)."""

import math

from pyspark.sql import DataFrame, SparkSession

from chatlens.sources import files

_CHAT_MESSAGE_TYPE = (
    "struct<message_id: bigint, text: string, date: bigint,"
    " `from`: struct<id: bigint, first_name: string, last_name: string, username: string>,"
    " chat: struct<id: bigint, title: string, chat_name: string>>"
)

# The first column of each table is its row identifier. Timestamps are timezone-naive and represent UTC.
SCHEMAS = {
    "chat_messages": (
        "archive_id bigint, message string, user_full_name string, from_username string, date string,"
        " chat_title string, chat_name string, chat_id string, archived_at timestamp_ntz"
    ),
    "topic_records": (
        "log_offset bigint, log_partition bigint, key binary, value binary, log_time timestamp_ntz,"
        " topic string"
    ),
    "chat_updates": (
        f"update_id bigint, message {_CHAT_MESSAGE_TYPE}, edited_message {_CHAT_MESSAGE_TYPE},"
        f" channel_post {_CHAT_MESSAGE_TYPE}"
    ),
    "corpus_lines": "line_id bigint, file_name string, line string",
    "update_lines": "line_id bigint, file_name string, line string",
    "labelled_posts": "post_id bigint, message string, is_positive string",
    "language_samples": "sample_id bigint, lang string, text string",
    "vector_lines": "vector_id bigint, numbers string",
    "language_profiles": "file_name string, body string",
}

# Approximate minimum compressed input that justifies the overhead of a text-processing task.
_MIN_TASK_BYTES = 192 * 1024
# Per-table multipliers for the processing cost per byte: lines of zeros compress extremely well.
_WORK_FACTORS = {"vector_lines": 16}
# With at least this much input per core, Spark's own file splits keep every core busy.
_SPLIT_BYTES = 128 * 1024 * 1024


def table_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def estimate_task_count(spark: SparkSession, table_name: str, size_bytes: float) -> int:
    """Estimate the number of tasks for per-row processing of ``size_bytes`` of compressed table data."""
    max_useful_tasks = math.ceil(
        size_bytes * _WORK_FACTORS.get(table_name, 1) / _MIN_TASK_BYTES
    )
    return max(
        1,
        min(spark.sparkContext.defaultParallelism, max_useful_tasks),
        math.ceil(size_bytes / _SPLIT_BYTES),
    )


def repartition_if_needed(df: DataFrame, path: str, table_name: str = "") -> DataFrame:
    """Repartition the table read from ``path`` if it has too few files to parallelize expensive per-row work.

    A table large enough to saturate the cluster is never shuffled.
    """
    spark = df.sparkSession
    file_count, size_bytes = files.get_file_count_and_size(spark, path)
    num_tasks = estimate_task_count(spark, table_name, size_bytes)
    if file_count < num_tasks <= spark.sparkContext.defaultParallelism:
        return df.repartition(num_tasks, df.columns[0])
    return df


def read_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table and apply ``repartition_if_needed``."""
    return repartition_if_needed(
        read_table(spark, data_dir, table_name),
        table_path(data_dir, table_name),
        table_name,
    )


def write_and_read(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write a new Parquet table, optionally partitioned by ``partition_by``, and read it back."""
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
