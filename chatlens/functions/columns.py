"""Small helpers for building expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def with_pushdown_barrier(value: ColumnOrName) -> Column:
    """Wrap ``value`` as a top-level column that downstream filters reuse instead of recomputing.

    Predicate pushdown inlines a projected expression into the filter, which doubles the cost of a
    parse or a model call. Spark never pushes a filter below the generator that produces its input.
    """
    return F.explode(F.array(value))


def total(column: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(column), F.lit(0))
