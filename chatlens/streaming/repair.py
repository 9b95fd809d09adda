"""Reconcile the scorer's output with its source topic and backfill missing records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.operators import envelopes
from chatlens.operators.joins import prepare_semi_join_keys
from chatlens.operators.language import UNKNOWN
from chatlens.operators.sentiment import count_negatives, count_positives
from chatlens.streaming.scorer import (
    POSITION,
    Labeller,
    messages_table,
    usable_envelopes,
)
from chatlens.workspace import Scratch

# Sort offsets in blocks of 2^16, so that no task sorts an entire topic partition.
_BLOCK_BITS = 16
_COUNT_COLUMNS = ("records", "positives", "negatives", "undetected")


def repair_gaps(records: DataFrame, labeller: Labeller, output: str) -> DataFrame:
    """Label valid records missing from the scorer's ``output``, append them as one load, and return the gaps.

    Run this only once the scorer has caught up with the topic, or it will later write duplicates of its backlog.
    Records are compared by partition and offset, and only missing ones are decoded. Raises ``RuntimeError``
    unless the repaired table contains every valid record exactly once.
    """
    table = messages_table(records.sparkSession, output)
    keys = list(POSITION)
    existing_offsets = table.read().select(keys)
    load_id = f"repair-{table.next_number}"
    with Scratch(records.sparkSession, "repair") as scratch:
        missing_offsets = scratch.store(
            records.select(keys).join(existing_offsets, keys, "left_anti")
        )
        unscored = envelopes.decode(
            records.join(prepare_semi_join_keys(missing_offsets), keys, "left_semi")
        )
        missing_records = scratch.store(usable_envelopes(unscored).dropDuplicates(keys))
        if not missing_records.isEmpty():
            table.append(load_id, labeller(missing_records))
        counts = (
            table.read()
            .select(*keys, F.lit(1).alias("copies"))
            .union(missing_records.select(*keys, F.lit(0)))
        )
        if (
            mismatch_count := counts.groupBy(keys)
            .agg(F.sum("copies").alias("copies"))
            .filter("copies <> 1")
            .count()
        ):
            raise RuntimeError(
                f"{mismatch_count:,} usable records are not in {output} exactly once."
            )
    return describe_gaps(existing_offsets, table.read(load_id))


def describe_gaps(existing_offsets: DataFrame, backfilled: DataFrame) -> DataFrame:
    """Return one row per gap: a run of ``backfilled`` records in a partition with no existing offset between them.

    Each gap is identified by the last existing offset before it, which may be in the same block or an earlier one.
    """
    boundaries = existing_offsets.withColumn("mark", F.col("log_offset"))
    combined = backfilled.select(*POSITION, "lang", "sentiment").unionByName(
        boundaries, allowMissingColumns=True
    )
    block_window = Window.partitionBy("log_partition", "block").orderBy("log_offset")
    gap_segments = (
        combined.withColumn("block", F.shiftright("log_offset", _BLOCK_BITS))
        .withColumn("after", F.max("mark").over(block_window))
        .filter(F.col("mark").isNull())
        .groupBy("log_partition", "block", "after")
        .agg(
            F.min("log_offset").alias("first_offset"),
            F.max("log_offset").alias("last_offset"),
            F.count("*").alias("records"),
            count_positives(),
            count_negatives(),
            F.count_if(F.col("lang") == UNKNOWN).alias("undetected"),
        )
    )
    preceding_window = (
        Window.partitionBy("log_partition")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = (
        combined.groupBy(
            "log_partition", F.shiftright("log_offset", _BLOCK_BITS).alias("block")
        )
        .agg(F.max("mark").alias("mark"))
        .withColumn("before_block", F.max("mark").over(preceding_window))
    )
    return (
        gap_segments.join(blocks, ["log_partition", "block"])
        .groupBy("log_partition", F.coalesce("after", "before_block").alias("gap"))
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        )
        .drop("gap")
    )
