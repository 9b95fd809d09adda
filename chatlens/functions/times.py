"""UTC date and time helpers, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatlens.functions.columns import ColumnOrName, as_column

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400


def sent_seconds(date: ColumnOrName = "date") -> Column:
    """Parse an envelope's date as epoch seconds, returning null unless it is 1 to 10 ASCII digits."""
    date = as_column(date)
    return F.when(date.rlike(r"\A[0-9]{1,10}\z"), date.try_cast("bigint"))


def round_down(seconds: ColumnOrName, step: int) -> Column:
    seconds = as_column(seconds)
    return seconds - F.pmod(seconds, F.lit(step))


def day_of(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(as_column(seconds) / DAY_SECONDS).cast("int"))


def week_of(day: ColumnOrName) -> Column:
    """Truncate a date or ``timestamp_ntz`` to the Monday of its week."""
    return F.trunc(as_column(day).cast("date"), "week")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` to exact decimal seconds since the Unix epoch."""
    elapsed = as_column(timestamp) - F.lit("1970-01-01").cast("timestamp_ntz")
    return elapsed.cast("decimal(20,6)")
