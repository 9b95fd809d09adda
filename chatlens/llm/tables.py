"""Readers for the corpus tables in a data directory, and the held-out split excluded from training."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.sources.tables import repartition_if_needed, table_path

FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table with all of its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if it has too few files to use all cores."""
    return repartition_if_needed(
        read_table(spark, data_dir, "documents"), table_path(data_dir, "documents")
    )


def held_out() -> Column:
    """Return a predicate selecting the fifth of all IDs held out for evaluation. Null IDs evaluate to null."""
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0
