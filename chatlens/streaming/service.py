"""The end-to-end service: ingest and scorer queries, coupled only through the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chatlens.operators.enrichment import ENRICHED_SCHEMA
from chatlens.sources.topics import Topic
from chatlens.streaming.ingest import start_ingest
from chatlens.streaming.running import BatchHandler, await_subscription
from chatlens.streaming.scorer import Labeller, messages_table, start_scorer


def ingest_output_path(output: str) -> str:
    """Return the directory that holds the ingest checkpoint, for restarting ingest independently."""
    return f"{output}/ingest"


def scorer_output_path(output: str) -> str:
    """Return the directory that holds the scorer's tables and checkpoint, for restarting it independently."""
    return f"{output}/scorer"


def read_labelled(spark: SparkSession, output: str) -> DataFrame:
    """Read the messages that the service has labelled so far."""
    return messages_table(spark, scorer_output_path(output), ENRICHED_SCHEMA).read()


def drain_service(
    updates: DataFrame,
    topic: Topic,
    label: Labeller,
    output: str,
    on_batch: BatchHandler | None = None,
    compact_every: int | None = None,
) -> None:
    """Publish all available updates, then label all records on the topic."""
    records = topic.subscribe(updates.sparkSession, scorer_output_path(output))
    start_ingest(updates, topic, ingest_output_path(output)).awaitTermination()
    start_scorer(
        records,
        label,
        scorer_output_path(output),
        on_batch,
        compact_every=compact_every,
    ).awaitTermination()


def start_service(
    updates: DataFrame,
    topic: Topic,
    label: Labeller,
    output: str,
    on_batch: BatchHandler | None = None,
    interval: str | None = None,
    compact_every: int | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the ingest and scorer queries, which run concurrently until stopped.

    The scorer resolves its starting offsets before ingest publishes anything, so it misses no
    records even when subscribing from the latest offsets.
    """
    records = topic.subscribe(updates.sparkSession, scorer_output_path(output))
    follow = interval or True
    scorer_query = start_scorer(
        records, label, scorer_output_path(output), on_batch, follow, compact_every
    )
    try:
        await_subscription(scorer_query)
        return (
            start_ingest(updates, topic, ingest_output_path(output), follow=follow),
            scorer_query,
        )
    except Exception:
        scorer_query.stop()
        raise
