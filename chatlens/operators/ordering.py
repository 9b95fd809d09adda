"""Ranking and range partitioning helpers that avoid processing an entire group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count. Passing it explicitly stops AQE coalescing small but costly partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based rank in ``place``.

    Spark also applies rank limits of up to 1,000 within each input partition, so at most ``n`` rows
    per group and partition are shuffled.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= n)


def assign_range_blocks(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition rows into blocks of similar size, with ascending partition IDs in ``block``.

    A window can then run per block, and a second step can merge the per-block aggregates. Range
    boundaries are sampled, so either use the result only once or materialize it first.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    return df.repartitionByRange(num_partitions, *order_by).withColumn(
        "block", F.spark_partition_id()
    )
