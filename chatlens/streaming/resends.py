"""A deduplicating scorer that labels each message once, even if the producer resends its record."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatlens.operators import envelopes
from chatlens.operators.joins import prepare_semi_join_keys
from chatlens.stores.loads import AppendTable
from chatlens.streaming.running import (
    BatchHandler,
    FollowMode,
    commit_state,
    start_foreach_batch,
)
from chatlens.streaming.scorer import POSITION, Labeller, ScorerOutput, usable_envelopes
from chatlens.workspace import cached


def start_first_sends(
    records: DataFrame,
    label: Labeller,
    output: str,
    on_batch: BatchHandler | None = None,
    follow: FollowMode = False,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Start a scorer that keeps only the first valid record per key. Records with a null key are not deduplicated.

    ``dropDuplicates`` would keep an arbitrary record within a batch, and shuffle all of a key's duplicates to one
    task. Instead, the state is an aggregate that combines map-side and needs no decoding: each key's record
    count, and whether its values differ.
    """
    tables = ScorerOutput(records.sparkSession, output, on_batch, compact_every)
    value_hash = F.xxhash64("value")
    history = F.struct(
        F.count("*").alias("sightings"),
        (F.min(value_hash) < F.max(value_hash)).alias("varies"),
    )
    key_histories = (
        records.filter(F.col("key").isNotNull())
        .groupBy("key")
        .agg(history.alias("history"))
    )

    def deduplicate_and_score(batch: DataFrame, batch_id: int) -> None:
        with cached(batch), cached(_get_first_valid_records(batch)) as candidate_keys:
            commit_state(batch)
            batch_records = batch.filter(F.col("history").isNull()).drop("history")
            tables.set_aside(batch_id, batch_records)
            first_offsets = _filter_unscored_keys(
                candidate_keys, tables.quarantine
            ).select(*(f"first.{name}" for name in POSITION))
            keyed_records = batch_records.join(
                first_offsets, list(POSITION), "left_semi"
            )
            deduplicated = keyed_records.unionByName(
                batch_records.filter(F.col("key").isNull())
            )
            tables.add(batch_id, label(usable_envelopes(deduplicated)))

    decoded = envelopes.nullify_valid_record_bytes(envelopes.decode(records), "value")
    records_and_histories = decoded.unionByName(key_histories, allowMissingColumns=True)
    return start_foreach_batch(
        records_and_histories, deduplicate_and_score, output, follow, mode="update"
    )


def _get_first_valid_records(batch: DataFrame) -> DataFrame:
    """Return the batch's ``first`` valid record for each key that is new or has differing values.

    ``before`` counts the key's records in earlier batches. ``otherwise`` adds its invalid records in this batch.
    """
    total_count = F.max("history.sightings")
    is_valid = envelopes.is_valid_envelope()
    key_stats = (
        batch.filter(F.col("key").isNotNull())
        .groupBy("key")
        .agg(
            F.min(F.when(is_valid, F.struct("log_time", *POSITION))).alias("first"),
            (total_count - F.count("status")).alias("before"),
            (total_count - F.count_if(is_valid)).alias("otherwise"),
            F.max("history.varies").alias("varies"),
        )
    )
    return key_stats.filter("first IS NOT NULL AND (before = 0 OR varies)")


def _filter_unscored_keys(
    candidate_keys: DataFrame, quarantine: AppendTable
) -> DataFrame:
    """Return the new keys, plus the rare previously seen keys whose other records were all quarantined."""
    new_keys = candidate_keys.filter("before = 0")
    seen_keys = candidate_keys.filter("before > 0")
    if seen_keys.isEmpty():
        return new_keys
    quarantined = quarantine.read().join(
        prepare_semi_join_keys(seen_keys.select("key")), "key", "left_semi"
    )
    quarantine_counts = quarantined.groupBy("key").agg(F.count("*").alias("otherwise"))
    return new_keys.unionByName(seen_keys.join(quarantine_counts, ["key", "otherwise"]))
