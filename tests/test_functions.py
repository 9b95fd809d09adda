from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from chatlens.functions.draws import uniform
from chatlens.functions.numbers import has_only_numbers, parse_numbers
from chatlens.functions.text import DEFAULT_FEATURIZER, Featurizer, clean
from chatlens.functions.times import day_of, epoch_seconds, sent_seconds, week_of
from chatlens.functions.words import fold_scripts, words
from tests.support import evaluate_column_function


def test_clean_removes_label_words_sequentially_after_lowercasing(spark):
    cases = {
        "Це ДОБРЕ дуже": "це  дуже",
        "Поганий день": " день",
        "недобре, непогано!": "не, не!",
        "погадобрено": "",
        "допоганобре": "добре",
        "ΟΔΟΣ İ": "ΟΔΟΣ İ".lower(),
        None: None,
    }
    assert evaluate_column_function(spark, clean, cases) == cases


def test_tokenizer_splits_only_on_spaces_and_drops_only_trailing_empty_tokens(spark):
    cases = {
        "Це ДОБРЕ дуже": ["це", "", "дуже"],
        "все добре": ["все"],
        "добре": [""],
        "добре погано": [],
        "": [""],
        "   ": [],
        " a": ["", "a"],
        "a  b  ": ["a", "", "b"],
        "a\tb\nc\N{NO-BREAK SPACE}": ["a\tb\nc\N{NO-BREAK SPACE}"],
        "a \n": ["a", "\n"],
        None: None,
    }
    assert evaluate_column_function(spark, DEFAULT_FEATURIZER.tokens, cases) == cases


def test_hash_buckets_are_compatible_with_saved_models(spark):
    cases = {
        "": 1372,
        "a": 1170,
        "the": 1710,
        "good": 168,
        "все": 681,
        "привіт!": 1683,
        "😀": 1379,
    }
    assert evaluate_column_function(spark, DEFAULT_FEATURIZER.bucket, cases) == cases


def test_width_and_label_words_are_configurable(spark):
    featurizer = Featurizer(width=500, label_words=("very ",))
    assert evaluate_column_function(spark, featurizer.buckets, ["a VERY good"]) == {
        "a VERY good": [170, 168]
    }


def test_words_are_runs_of_letters_and_marks_after_script_normalization(spark):
    cases = {
        "Ab-c3d 😀": ["Ab", "c", "d"],
        "e\N{COMBINING ACUTE ACCENT}x\N{ZERO WIDTH SPACE}y": [
            "e\N{COMBINING ACUTE ACCENT}x",
            "y",
        ],
        "ひらカ・タ 한글 Việt": ["ああアアア", "가가", "Viểt"],
        "\N{ARABIC LETTER FARSI YEH}": ["\N{ARABIC LETTER YEH}"],
        "123 :)": [],
        None: None,
    }
    assert (
        evaluate_column_function(
            spark, lambda text: F.transform(words(text), fold_scripts), cases
        )
        == cases
    )


def test_parse_numbers_rejects_entire_line_if_any_value_is_invalid(spark):
    valid = {
        "2 2.0 2e0": [2.0] * 3,
        "-1. +.5 1E-2  ": [-1.0, 0.5, 0.01],
        "  ": [],
        "0 " * 50_000: [0.0] * 50_000,
    }
    invalid = [
        None,
        "",
        " 1",
        "1  2",
        "1\t2",
        "1,5",
        "1\n",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        ".",
        "-",
        "٣",
    ]
    cases = valid | {"1e300": [1e300], "9" * 250 + "e99": None} | dict.fromkeys(invalid)
    assert evaluate_column_function(spark, parse_numbers, cases) == cases
    assert evaluate_column_function(spark, has_only_numbers, cases) == {
        line: parsed is not None for line, parsed in cases.items()
    }


def test_sent_seconds_accepts_only_one_to_ten_ascii_digits(spark):
    invalid = [
        None,
        "",
        "-1",
        "12\n",
        " 1",
        "1.0",
        "١٢",
        "17070912000",
        "2024-02-05T00:00:00Z",
    ]
    cases = {"0": 0, "007": 7, "9999999999": 9_999_999_999} | dict.fromkeys(invalid)
    assert evaluate_column_function(spark, sent_seconds, cases) == cases


def test_days_weeks_and_seconds_are_in_utc(spark):
    days = {
        0: date(1970, 1, 1),
        86_399: date(1970, 1, 1),
        9_999_999_999: date(2286, 11, 20),
    }
    assert evaluate_column_function(spark, day_of, days, "bigint") == days
    weeks = {
        datetime(2024, 2, 11, 23, 59): date(2024, 2, 5),
        datetime(2024, 2, 12): date(2024, 2, 12),
    }
    assert evaluate_column_function(spark, week_of, weeks, "timestamp_ntz") == weeks
    # The first timestamp falls in a DST gap in the session time zone.
    seconds = {
        datetime(2024, 3, 10, 2, 30, 0, 1): Decimal("1710037800.000001"),
        datetime(1969, 12, 31): -86_400,
    }
    assert (
        evaluate_column_function(spark, epoch_seconds, seconds, "timestamp_ntz")
        == seconds
    )


def test_samples_are_uniform_and_independent_across_salts(spark):
    samples_df = spark.range(20_000).select(
        uniform("id", "one").alias("a"), uniform("id", "two").alias("b")
    )
    low, high, mean, correlation = samples_df.agg(
        F.min("a"), F.max("a"), F.avg("a"), F.corr("a", "b")
    ).first()
    assert 0 <= low < high < 1
    assert abs(mean - 0.5) < 0.01
    assert abs(correlation) < 0.03
