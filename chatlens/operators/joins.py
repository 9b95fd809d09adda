"""Join helpers that broadcast based on measured size and fall back to salting to handle key skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.functions.columns import total
from chatlens.operators.ordering import get_shuffle_partitions
from chatlens.workspace import materialize

BROADCAST_SETTING = "spark.chatlens.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Per-row overhead of a broadcast hash table, excluding the column values.
_ROW_OVERHEAD_BYTES = 64


def broadcast_limit(df: DataFrame) -> int:
    """Return this library's broadcast threshold, in bytes, for the session of ``df``."""
    return int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` is within the broadcast threshold. This triggers a job, so cache or store it first."""
    row_bytes = F.octet_length(
        F.concat_ws("", *(F.col(name).cast("string") for name in df.columns))
    )
    return df.agg(total(row_bytes + _ROW_OVERHEAD_BYTES)).first()[0] <= broadcast_limit(
        df
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the threshold, otherwise return it unchanged for a shuffle join."""
    return F.broadcast(df) if fits_broadcast(df) else df


def prepare_semi_join_keys(keys: DataFrame) -> DataFrame:
    """Broadcast semi-join keys to avoid shuffling the large table, or deduplicate them if they don't fit."""
    return F.broadcast(keys) if fits_broadcast(keys) else keys.distinct()


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: Column,
    num_partitions: int | None = None,
) -> DataFrame:
    """Left-join a lookup table with one row per key, salting the join key to handle skew in ``df``.

    Each key's rows are distributed across partitions by the hash of ``salt_by``. Lookup rows are
    replicated only for salts that occur with their key, so rare keys aren't multiplied. Every step uses
    ``num_partitions`` partitions, which defaults to the session's shuffle partition count.
    """
    num_partitions = num_partitions or get_shuffle_partitions(df.sparkSession)
    join_keys = [key, "_salt"]
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), F.lit(4 * num_partitions))
    ).repartition(num_partitions, *join_keys)
    salted_lookup = (
        salted.select(join_keys)
        .distinct()
        .repartition(num_partitions, key)
        .join(lookup_df.repartition(num_partitions, key), key)
    )
    return salted.join(
        salted_lookup.repartition(num_partitions, *join_keys), join_keys, "left"
    ).drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: Column,
    num_partitions: int | None = None,
) -> DataFrame:
    """Left-join a lookup table with one row per key, using a broadcast join if it fits and a salted join otherwise."""
    lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), key, "left")
    return salted_lookup_join(df, lookup_df, key, salt_by, num_partitions)
