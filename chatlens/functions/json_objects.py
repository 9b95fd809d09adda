"""Strict parsing of strings that should each contain exactly one JSON object.

Spark's JSON parser is permissive: it ignores content after the first value, keeps the fields parsed before
an error and reformats floating-point numbers. These expressions wrap it to avoid all three behaviours.
"""

import uuid
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from chatlens.functions.columns import ColumnOrName, as_column, bind_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# The sentinel is random so that input can't spoof the wrapper keys or number markers built from it.
_SENTINEL = uuid.uuid4().hex[:12]
_STRING_BODY = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_NEXT_NUMBER = rf'\G((?:"{_STRING_BODY}"|[^"0-9-])*+)({_NUMBER})(?=\s*+[,\]}}])'
_INEXACT_NUMBER = r"[:,\[]\s*+(?:-0|-?+[0-9]++[.eE])"


def _parse_strict(text: Column, data_type: DataType) -> Column:
    """Parse the text as ``data_type``, returning null unless the entire text is one valid JSON object.

    The text is parsed as the first of two entries in a wrapper object. Any trailing content either makes
    the wrapper malformed or changes its keys.
    """
    wrapper_schema = StructType(
        [
            StructField(_SENTINEL, MapType(StringType(), data_type)),
            StructField("corrupt", StringType()),
        ]
    )
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":{{"{_SENTINEL}":'),
        text,
        F.lit(f',"{_SENTINEL}.":null}}}}'),
    )

    def unwrap(parsed: Column) -> Column:
        has_expected_keys = F.map_keys(parsed[_SENTINEL]) == F.lit(
            [_SENTINEL, f"{_SENTINEL}."]
        )
        return F.when(
            parsed["corrupt"].isNull() & has_expected_keys, parsed[_SENTINEL][_SENTINEL]
        )

    return bind_once(F.from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS), unwrap)


def extract_json_fields(text: ColumnOrName, field_names: Sequence[str]) -> Column:
    """Return the named top-level fields as a struct of strings, or null if the text is not one JSON object.

    Strings are unescaped, and other values become their JSON text without whitespace. Missing and null
    fields are null. For duplicate keys, the last value is used.
    """
    schema = StructType([StructField(name, StringType()) for name in field_names])

    def strip_markers(fields: Column) -> Column:
        unmarked = [
            F.regexp_replace(fields[name], f'"?<{_SENTINEL}|{_SENTINEL}>"?', "").alias(
                name
            )
            for name in field_names
        ]
        return F.when(fields.isNotNull(), F.struct(*unmarked))

    def parse(json: Column) -> Column:
        # Parse numbers as marked strings to preserve the exact formatting of values like 12345678.90.
        marked = F.regexp_replace(json, _NEXT_NUMBER, f'$1"<{_SENTINEL}$2{_SENTINEL}>"')
        with_exact_numbers = bind_once(_parse_strict(marked, schema), strip_markers)
        return F.when(json.rlike(_INEXACT_NUMBER), with_exact_numbers).otherwise(
            _parse_strict(json, schema)
        )

    return bind_once(as_column(text), parse)


def parse_typed_object(text: ColumnOrName, schema: StructType) -> Column:
    """Parse the text into a struct, returning null unless it is one JSON object that matches ``schema``.

    The schema may contain strings, bigints and nested structs. At any depth, a struct requires an object and a
    bigint a 64-bit integer literal, while a string accepts any value, as in ``extract_json_fields``. Missing and
    null fields are null. For duplicate keys, the last value is used.
    """

    def parse(json: Column) -> Column:
        # A single typed parse handles nearly all input, but it reformats floats and rejects a mistyped value
        # even if a later duplicate key overrides it. Those cases fall back to level-by-level parsing.
        fast_path = F.when(~json.rlike(_INEXACT_NUMBER), _parse_strict(json, schema))
        marked = F.regexp_replace(
            _prefix_strings(json), _NEXT_NUMBER, f'$1"<{_SENTINEL}$2{_SENTINEL}>"'
        )
        validated = _validate_struct(
            _parse_strict(marked, _build_prefixed_schema(schema)), schema
        )
        return F.coalesce(
            fast_path,
            bind_once(
                validated, lambda result: F.when(result["fits"], result["value"])
            ),
        )

    return bind_once(as_column(text), parse)


def _prefix_strings(text: ColumnOrName) -> Column:
    """Prefix every string and key with "s" to distinguish the string "1" from the number 1 after parsing."""
    return F.regexp_replace(text, f'"({_STRING_BODY})"', '"s$1"')


def _build_prefixed_schema(schema: StructType) -> StructType:
    return StructType([StructField(f"s{name}", StringType()) for name in schema.names])


def _validate_struct(marked_fields: Column, schema: StructType) -> Column:
    """Validate one nesting level against ``schema``, returning a struct of the typed ``value`` and a ``fits`` flag.

    Fields of the same type are converted together to keep the expression small.
    """
    names_by_type = defaultdict(list)
    for field in schema:
        names_by_type[field.dataType].append(field.name)
    positions = {
        name: (f"of_{n}", idx)
        for n, names in enumerate(names_by_type.values())
        for idx, name in enumerate(names)
    }

    def convert_fields(fields: Column) -> Column:
        values_by_type = {
            data_type: F.array(*(fields[f"s{name}"] for name in names))
            for data_type, names in names_by_type.items()
        }
        groups = (
            _convert_values(values, data_type).alias(f"of_{n}")
            for n, (data_type, values) in enumerate(values_by_type.items())
        )
        return F.when(fields.isNotNull(), F.struct(*groups))

    def combine_groups(groups: Column) -> Column:
        value = F.struct(
            *(
                groups[positions[name][0]][positions[name][1]]["value"].alias(name)
                for name in schema.names
            )
        )
        all_valid = F.array_min(
            F.concat(*(groups[f"of_{n}"]["fits"] for n in range(len(names_by_type))))
        )
        return _build_conversion_result(
            value, groups.isNotNull() & F.coalesce(all_valid, F.lit(True))
        )

    return bind_once(bind_once(marked_fields, convert_fields), combine_groups)


def _convert_values(marked_values: Column, data_type: DataType) -> Column:
    """Convert each non-null element to a struct of its typed ``value`` and a ``fits`` validity flag."""

    def convert(text: Column) -> Column:
        if isinstance(data_type, StructType):
            return _validate_struct(
                F.when(
                    text.startswith("{"),
                    F.from_json(text, _build_prefixed_schema(data_type)),
                ),
                data_type,
            )
        if isinstance(data_type, LongType):
            number = F.regexp_extract(
                text, rf"\A<{_SENTINEL}(-?[0-9]+){_SENTINEL}>", 1
            ).try_cast("bigint")
            return _build_conversion_result(number, number.isNotNull())
        unmarked = F.regexp_replace(
            text, f'(")s({_STRING_BODY}")|"?<{_SENTINEL}|{_SENTINEL}>"?', "$1$2"
        )
        return _build_conversion_result(
            F.when(text.startswith("s"), F.substr(text, F.lit(2))).otherwise(unmarked),
            F.lit(True),
        )

    return F.transform(
        marked_values, lambda text: F.when(text.isNotNull(), convert(text))
    )


def _build_conversion_result(value: Column, is_valid: Column) -> Column:
    return F.struct(value.alias("value"), is_valid.alias("fits"))


def field_types(text: ColumnOrName) -> Column:
    """Return an array of ``(field, json_type)`` for the top-level fields, or null if the text is not one JSON object.

    For duplicate keys, the last value is used.
    """

    def infer_json_type(value: Column) -> Column:
        return (
            F.when(value.isNull(), "null")
            .when(value.startswith("s"), "string")
            .when(value.startswith("{"), "object")
            .when(value.startswith("["), "array")
            .when(value.isin("true", "false"), "boolean")
            .when(value.rlike(r"\A-?[0-9]+\z"), "integer")
            .otherwise("fraction")
        )

    def describe_fields(reversed_entries: Column) -> Column:
        def describe_field(name: Column) -> Column:
            value = F.element_at(
                reversed_entries,
                F.array_position(reversed_entries["key"], name).cast("int"),
            )["value"]
            return F.struct(
                F.substr(name, F.lit(2)).alias("field"),
                bind_once(value, infer_json_type).alias("json_type"),
            )

        return F.transform(F.array_distinct(reversed_entries["key"]), describe_field)

    parsed = _parse_strict(_prefix_strings(text), MapType(StringType(), StringType()))
    return bind_once(F.reverse(F.map_entries(parsed)), describe_fields)
