"""Deterministic pseudorandom values, hashed from row IDs so that retries and file layout don't affect them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatlens.functions.columns import ColumnOrName, as_column

SEED = 42


def shuffled(row_id: ColumnOrName, purpose: str, seed: int = SEED) -> Column:
    """Return a pseudorandom 64-bit sort key for the ID, salted so that each ``purpose`` has its own order.

    xxHash64 is invertible for a single 64-bit value, so distinct IDs never collide.
    """
    return F.xxhash64(F.lit(f"{purpose}:{seed}"), as_column(row_id).cast("bigint"))


def uniform(row_id: ColumnOrName, purpose: str, seed: int = SEED) -> Column:
    """Return a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(shuffled(row_id, purpose, seed), 11) / float(2**53)
