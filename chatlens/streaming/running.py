"""Helpers for starting and managing streaming queries.

Every query checkpoints to ``<output>/checkpoint``, next to the tables that it writes, so batch ids
and load ids stay in sync. A query restarted on the same output resumes from its checkpoint.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from chatlens.sources import files
from chatlens.stores.loads import DELETED_COLUMN, KeyedTable
from chatlens.workspace import default_settings

BatchHandler = Callable[[DataFrame, int], None]
# False: process the available data, then stop. True: run until stopped.
# A string such as "10 seconds": run until stopped, with that trigger interval.
FollowMode = bool | str

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
# Query state never expires, so keep it on disk rather than on the heap.
_ROCKSDB_STATE_CONF = {
    STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise each partition's state store preallocates 4 MB of disk, regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def start(
    spark: SparkSession, writer: DataStreamWriter, output: str, follow: FollowMode
) -> StreamingQuery:
    """Start a query, using RocksDB unless the session sets a state store. Leaves the session config unchanged."""
    writer = writer.option("checkpointLocation", f"{output}/checkpoint")
    if not follow:
        writer = writer.trigger(availableNow=True)
    elif isinstance(follow, str):
        writer = writer.trigger(processingTime=follow)
    with default_settings(spark, _ROCKSDB_STATE_CONF):
        return writer.start()


def start_foreach_batch(
    df: DataFrame,
    batch_handler: BatchHandler,
    output: str,
    follow: FollowMode,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query whose ``batch_handler`` writes each micro-batch as one load of the tables in ``output``.

    Raises if tables exist without a checkpoint: batch ids would reset, and new batches be mistaken for replays.
    """
    spark = df.sparkSession
    if not files.exists(spark, f"{output}/checkpoint") and files.matching(
        spark, f"{output}/*/load_no=*"
    ):
        raise FileExistsError(
            f"{output} holds tables but no checkpoint; restore that or use a new folder."
        )
    return start(
        spark,
        df.writeStream.outputMode(mode).foreachBatch(batch_handler),
        output,
        follow,
    )


def commit_state(batch: DataFrame) -> None:
    """Evaluate a batch with a no-op write. Spark needs this to commit its state, even for an already written replay."""
    batch.write.format("noop").mode("append").save()


def start_upserts(
    changes: DataFrame, table: KeyedTable, output: str, follow: FollowMode
) -> StreamingQuery:
    """Upsert each micro-batch of changes from a streaming aggregate. Deletes for keys not in the table are ignored."""

    def drop_unmatched_deletes(existing: DataFrame, batch: DataFrame) -> DataFrame:
        joined = batch.join(
            existing.selectExpr(*table.keys, "true AS is_stored"), table.keys, "left"
        )
        return joined.filter(f"is_stored OR NOT {DELETED_COLUMN}")

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            commit_state(batch)
        elif DELETED_COLUMN in batch.columns:
            table.merge(batch_id, batch, drop_unmatched_deletes)
        else:
            table.upsert(batch_id, batch)

    return start_foreach_batch(changes, upsert_batch, output, follow, mode="update")


def await_subscription(query: StreamingQuery) -> None:
    """Block until the query has polled its source once, whether or not data was available."""
    while not query.awaitTermination(timeout=0.1):
        status = query.status
        if (
            query.lastProgress
            or status["isDataAvailable"]
            or status["message"].startswith("Waiting")
        ):
            return


@contextmanager
def running(*streams: StreamingQuery) -> Iterator[Callable[[], None]]:
    """Stop the queries on exit. Yields a function that blocks until each in turn has processed all available data."""

    def process_all_available() -> None:
        for query in streams:
            # The first call can return early if a source poll began before the last file arrived.
            query.processAllAvailable()
            query.processAllAvailable()

    try:
        yield process_all_available
    finally:
        for query in streams:
            query.stop()
