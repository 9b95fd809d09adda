"""Tests for JSON object parsing. The malformed JSON inputs are synthetic."""

import json
import random

from pyspark.sql.types import StructType

from chatlens.functions.json_objects import (
    field_types,
    extract_json_fields,
    parse_typed_object,
)
from tests.support import evaluate_column_function


def message_of(text):
    return extract_json_fields(text, ["message"])


def test_extracts_values_as_strings(spark):
    cases = {
        r'{"message": "a\"\\\n\u0416\ud83d\ude00"}': 'a"\\\nЖ😀',
        ' {"message": 17}\r\n': "17",
        '{"message": true}': "true",
        '{"message": { "a" : [1, null, "x y"] }}': '{"a":[1,null,"x y"]}',
        '{"message": 12345678.90}': "12345678.90",
        '{"message": [1e3, -0, "2.50", {"a": 1.10}]}': '[1e3,-0,"2.50",{"a":1.10}]',
        '{"message": "at 10:30.5, \\"1.0\\"", "other": 2.5}': 'at 10:30.5, "1.0"',
        '{"message": 123456789012345678901234567890}': "123456789012345678901234567890",
        '{"message": "first", "message": "last"}': "last",
        '{"message": "first", "message": null}': None,
        '{"Message": "x", "inner": {"message": "y"}, "corrupt": 1}': None,
        '{"message": ""}': "",
        "{}": None,
    }
    assert evaluate_column_function(spark, message_of, cases) == {
        text: {"message": value} for text, value in cases.items()
    }


def test_rejects_input_that_is_not_a_single_valid_object(spark):
    texts = [
        *(
            None,
            "",
            " ",
            "null",
            "17",
            '""',
            '"text"',
            "[]",
            '[{"message": "a"}]',
            "{bad",
            "{'message': 'a'}",
        ),
        *(
            '{"message": "a"',
            '{"message": "a",}',
            '{"message": "a"} x',
            '{"message": "a"}{}',
            '{"message": "a"}}',
        ),
        *(
            '{"message": "a"}, "b": 1',
            '{"message": "a"}}} x',
            '{"message": "a", "b": NaN}',
            '{"b": 01.5}',
            "{1.5: 2}",
        ),
        *(
            '{"message": "a", "b": "\t"}',
            r'{"message": "\x"}',
            '{"message": "a" /* b */}',
            '{"b": 1.}',
        ),
        "\N{BYTE ORDER MARK}{}",
    ]
    assert evaluate_column_function(spark, message_of, texts) == dict.fromkeys(texts)
    assert evaluate_column_function(spark, field_types, texts) == dict.fromkeys(texts)


def test_validation_matches_strict_parser_on_fuzzed_json(spark):
    rng = random.Random(5)
    valid_json = '{"a": [1, -2.5e3, {"b": "x\\"y"}], "message": "hi \\u0416", "c": null, "d": true}'
    texts = {valid_json[:end] for end in range(len(valid_json) + 1)}
    for _ in range(3_000):
        pos = rng.randrange(len(valid_json) + 1)
        texts.add(
            valid_json[:pos]
            + rng.choice(["", *'{}[]",:\\ 0e.-\t'])
            + valid_json[pos + rng.randrange(3) :]
        )

    def is_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    expected = {text for text in texts if is_object(text)}
    for function in (message_of, field_types):
        assert {
            text
            for text, value in evaluate_column_function(spark, function, texts).items()
            if value is not None
        } == expected


def test_field_types_are_inferred_from_literal_syntax(spark):
    text = (
        '{"a": "1", "b": 1, "c": 1.0, "d": 1e2, "e": "true", "f": false, "g": {}, "h": [], "i": null,'
        ' "j": 1, "j": "[", "": 100000000000000000000000000000000000000000, "k": 1e999, "A": ""}'
    )
    inferred_types = evaluate_column_function(spark, field_types, [text])[text]
    assert sorted((entry["field"], entry["json_type"]) for entry in inferred_types) == [
        *(
            ("", "integer"),
            ("A", "string"),
            ("a", "string"),
            ("b", "integer"),
            ("c", "fraction"),
        ),
        *(
            ("d", "fraction"),
            ("e", "string"),
            ("f", "boolean"),
            ("g", "object"),
            ("h", "array"),
        ),
        *(("i", "null"), ("j", "string"), ("k", "fraction")),
    ]


def test_nested_field_types_must_match_schema(spark):
    schema = StructType.fromDDL("id bigint, inner struct<text: string, n: bigint>")
    invalid_bigints = ['"1"', '""', "1.0", "1e2", "true", "[1]", "{}", str(2**63)]
    cases = {f'{{"inner": {{"n": {value}}}}}': None for value in invalid_bigints}
    cases |= {
        f'{{"inner": {value}}}': None
        for value in ('"{}"', '""', "[]", "[{}]", "1", "false")
    }
    cases |= dict.fromkeys(
        [
            "{}{}",
            "{} 1.5",
            "[{}]",
            "null",
            "{'id': 1}",
            '{"id": 1, "id": "2"}',
            '{"id": 01}',
        ]
    )
    cases |= {
        '{"ID": "x", "id": -9223372036854775808, "inner": null}': {
            "id": -(2**63),
            "inner": None,
        },
        '{"id": "x", "id": -0, "inner": 3, "inner": {}}': {
            "id": 0,
            "inner": {"text": None, "n": None},
        },
    }
    string_cases = {
        "12.50": "12.50",
        "17": "17",
        '[1e3, {"s": "s\\""}]': '[1e3,{"s":"s\\""}]',
        '"at 1:2.5"': "at 1:2.5",
    }
    for value, text in string_cases.items():
        cases[f'{{"inner": {{"text": {value}, "n": 7}}}}'] = {
            "id": None,
            "inner": {"text": text, "n": 7},
        }
    assert (
        evaluate_column_function(
            spark, lambda text: parse_typed_object(text, schema), cases
        )
        == cases
    )
