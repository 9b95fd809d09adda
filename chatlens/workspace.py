"""Scratch files and checkpoints on shared storage, so intermediate results survive executor loss."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from chatlens.sources import files

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Number of active contexts that use each config default this module has set on a session.
_default_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_defaults_lock = threading.Lock()


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="chatlens-")
    if not current_dir:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint root."""
    return f"{get_checkpoint_root(spark)}/chatlens/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, truncating the lineage."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def default_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Apply defaults for unset session config keys until the last context that uses them exits."""
    with _defaults_lock:
        managed_keys = [
            key
            for key in values
            if (spark, key) in _default_ref_counts or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            spark.conf.set(key, values[key])
            _default_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _defaults_lock:
            for key in managed_keys:
                _default_ref_counts[spark, key] -= 1
                if not _default_ref_counts[spark, key]:
                    del _default_ref_counts[spark, key]
                    spark.conf.unset(key)


def store(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to shared storage as compressed Parquet, clean up the shuffle files, and read the result back.

    Store an aggregate before joining it back to its input on a potentially hot key: Spark splits skewed join
    partitions only if neither side comes directly from an aggregation on the join key.
    """
    spark = rows.sparkSession
    folder = folder or new_scratch_path(spark, "table")
    with default_settings(spark, {_SHUFFLE_CLEANUP_KEY: "true"}):
        rows.write.parquet(folder, compression="zstd")
    return spark.read.schema(rows.schema).parquet(folder)


class Scratch:
    """Context manager for a temporary directory that is deleted on exit.

    Data needed after the ``with`` block must be written elsewhere first.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._root = new_scratch_path(spark, purpose)
        self._made = [self._root]

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        for folder in self._made:
            file_system, hadoop_path = files.resolve_hadoop_path(self._spark, folder)
            file_system.delete(hadoop_path, True)

    def folder(self) -> str:
        return f"{self._root}/{uuid.uuid4().hex}"

    def store(self, rows: DataFrame) -> DataFrame:
        return store(rows, self.folder())

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows`` until the context exits. Unlike ``store``, this preserves partitioning and row order."""
        checkpointed = materialize(rows)
        self._made.append(
            checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        )
        return checkpointed
