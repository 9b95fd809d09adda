"""Mergeable sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatlens.functions.columns import ColumnOrName, as_column

# 2 ** 14 registers use 16 KB and give a standard error of about 0.8%.
LOG_REGISTERS = 14


def distinct_sketch(value: ColumnOrName) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    value = as_column(value)
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), LOG_REGISTERS)
