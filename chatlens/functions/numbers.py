"""Parsing and validation of space-separated numeric vectors."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatlens.functions.columns import ColumnOrName, as_column, bind_once
from chatlens.functions.text import tokenize

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_NUMBER = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_NUMBER_LINE_PATTERN = rf"\A(?!\z)(?:{_NUMBER}(?: |\z))*+ *+\z"
# Only a number with a very long exponent or very many digits can overflow a double.
_HUGE_NUMBER_PATTERN = r"[eE][+]?+[0-9]{3}|[0-9]{200}"


def parse_numbers(line: ColumnOrName) -> Column:
    """Parse finite decimal numbers separated by single spaces, returning null for any other content.

    Trailing spaces are allowed. Null and empty lines return null.
    """
    line = as_column(line)
    infinities = F.array(F.lit(float("inf")), F.lit(float("-inf")))
    values = F.when(line.rlike(_NUMBER_LINE_PATTERN), tokenize(line)).cast(
        "array<double>"
    )
    return bind_once(
        values, lambda parsed: F.when(~F.arrays_overlap(parsed, infinities), parsed)
    )


def has_only_numbers(line: ColumnOrName) -> Column:
    """Check whether ``parse_numbers`` accepts the line, parsing it only if a number might overflow."""
    line = as_column(line)
    all_finite = F.when(
        line.rlike(_HUGE_NUMBER_PATTERN), parse_numbers(line).isNotNull()
    ).otherwise(True)
    return F.coalesce(line.rlike(_NUMBER_LINE_PATTERN), F.lit(False)) & all_finite
