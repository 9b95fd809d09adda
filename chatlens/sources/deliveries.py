"""Split a stored table into batches, to replay history as incremental loads or streams."""

import math
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.operators.ordering import get_shuffle_partitions
from chatlens.sources import files
from chatlens.sources.tables import (
    SCHEMAS,
    read_table,
    table_path,
    estimate_task_count,
    write_and_read,
)
from chatlens.workspace import new_scratch_path

# Approximate number of files, or file splits, per core in one batch of a large table.
_FILES_PER_CORE = 4


class Backlog(NamedTuple):
    """A directory of Parquet files and the number of files to read per micro-batch."""

    path: str
    files_per_batch: int | None = None


def files_per_batch(spark: SparkSession) -> int:
    """Return a batch size in files that saturates the cluster but is small enough to cache and to retry."""
    return _FILES_PER_CORE * max(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )


def count_batches(spark: SparkSession, data_dir: str, table_name: str) -> int:
    """Estimate the number of batches in a table, at ``files_per_batch`` file splits each."""
    _, size_bytes = files.get_file_count_and_size(
        spark, table_path(data_dir, table_name)
    )
    return math.ceil(
        estimate_task_count(spark, table_name, size_bytes) / files_per_batch(spark)
    )


def split_into_loads(df: DataFrame, column: str, num_loads: int) -> list[DataFrame]:
    """Split a DataFrame into loads of roughly equal size, by consecutive ranges of a non-null column.

    Every row is in exactly one load. Each load rescans the input, so for more than a few use ``stage_loads``.
    """
    if not (bounds := _compute_range_bounds(df, column, num_loads)):
        return [df] * num_loads
    value = F.col(column)
    predicates = [
        value <= bounds[0],
        *((value > low) & (value <= high) for low, high in pairwise(bounds)),
        value > bounds[-1],
    ]
    return [df.filter(predicate) for predicate in predicates]


def stage_loads(
    df: DataFrame, column: str, num_loads: int, staging_dir: str
) -> list[DataFrame]:
    """Split like ``split_into_loads``, but write each load to its own partition of a new directory in one scan."""
    bounds = F.array(*_compute_range_bounds(df, column, num_loads))
    with_load_no = df.withColumn(
        "load_no", F.size(F.filter(bounds, lambda bound: bound < F.col(column)))
    )
    staged = write_and_read(with_load_no, staging_dir, partition_by="load_no")
    return [
        staged.filter(F.col("load_no") == load_no).drop("load_no")
        for load_no in range(num_loads)
    ]


def _compute_range_bounds(df: DataFrame, column: str, num_loads: int) -> list[Column]:
    quantiles = [i / num_loads for i in range(1, num_loads)]
    # Collect the bounds as strings, because Python would convert timestamps to the driver's local time zone.
    bounds = df.agg(
        F.percentile_approx(column, quantiles, 50 * num_loads).cast("array<string>")
    ).first()[0]
    return [F.lit(bound).cast(df.schema[column].dataType) for bound in bounds or ()]


def prepare_table_backlog(
    spark: SparkSession, data_dir: str, table_name: str, min_batches: int
) -> Backlog:
    """Prepare a table's files for streaming in at least ``min_batches`` micro-batches, in no particular order.

    A table with enough files is read in place, a few files per core at a time. Otherwise, a repartitioned
    copy is written to a scratch directory.
    """
    path = table_path(data_dir, table_name)
    file_count, size_bytes = files.get_file_count_and_size(spark, path)
    if file_count > min_batches:
        return Backlog(path, min(files_per_batch(spark), file_count // min_batches))
    tasks_per_batch = estimate_task_count(spark, table_name, size_bytes / min_batches)
    df = read_table(spark, data_dir, table_name)
    staging_dir = new_scratch_path(spark, table_name)
    df.repartition(min_batches * tasks_per_batch, df.columns[0]).write.parquet(
        staging_dir
    )
    return Backlog(staging_dir, tasks_per_batch)


def stream_backlog(spark: SparkSession, table_name: str, backlog: Backlog) -> DataFrame:
    """Read the backlog's files as a stream, using the schema of ``table_name``."""
    files.ensure_folder(spark, backlog.path)
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if backlog.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", backlog.files_per_batch)
    return reader.parquet(backlog.path)
