"""Helpers for directories and small files on any Hadoop-compatible file system."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a fully qualified, escaped URI, for use outside Spark and on other machines."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each file that matches a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return {
        status.getPath().toString(): status.getLen()
        for status in fs.globStatus(hadoop_path) or ()
    }


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically, by writing a temporary file and renaming it."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Can't create {path}.")


def get_file_count_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return a path's recursive file count, excluding its ``_SUCCESS`` marker, and total size in bytes."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return (
        summary.getFileCount() - len(matching(spark, f"{path}/_SUCCESS")),
        summary.getLength(),
    )


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it is missing, so that a stream can monitor it before any files arrive."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
