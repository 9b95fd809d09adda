"""Jobs that write labelled messages to persistent tables and keep those tables up to date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chatlens.plans.shipped import (
    CURRENT_MODEL_NAME,
    PREVIOUS_MODEL_NAME,
    load_bundled_enricher,
    load_bundled_model,
)
from chatlens.sources.deliveries import split_into_loads
from chatlens.sources.tables import read_repartitioned, read_table
from chatlens.stores import archive
from chatlens.workspace import new_scratch_path

LOADS = 3


def enrich_archive_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Backfill labelled messages into a table partitioned by day. A rerun overwrites only its date range."""
    messages = read_repartitioned(spark, data_dir, "chat_messages")
    output = output or new_scratch_path(spark, "labelled-archive")
    return archive.backfill(
        messages, load_bundled_enricher(spark, data_dir), output, first_day, last_day
    )


def enrich_archive_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge the archive into a new table with one labelled row per distinct envelope.

    The last load is replayed to simulate a retry; the table handles it idempotently.
    """
    table = archive.EnvelopeTable(spark, new_scratch_path(spark, "envelopes"))
    enrich = load_bundled_enricher(spark, data_dir)
    loads = list(
        enumerate(
            split_into_loads(
                read_table(spark, data_dir, "chat_messages"), "archived_at", LOADS
            )
        )
    )
    for load_id, messages in [*loads, loads[-1]]:
        table.add(load_id, messages, enrich)
    return table.read()


def rescore_after_model_change(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the archive scored by the previous model, rescore it with the current one, and return the changes."""
    table = archive.ScoredArchive(
        spark, output or new_scratch_path(spark, "scored-archive")
    )
    table.create(
        read_repartitioned(spark, data_dir, "chat_messages"),
        load_bundled_model(spark, data_dir, PREVIOUS_MODEL_NAME),
    )
    return table.update(load_bundled_model(spark, data_dir, CURRENT_MODEL_NAME))


def apply_message_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert chat updates into a new table of each message's latest text and sentiment."""
    table = archive.MessageTable(spark, new_scratch_path(spark, "messages"))
    model = load_bundled_model(spark, data_dir)
    loads = split_into_loads(
        read_table(spark, data_dir, "chat_updates"), "update_id", LOADS
    )
    for load_id, updates in enumerate(loads):
        table.apply(load_id, updates, model)
    return table.read()
