import zlib

import numpy as np
import pytest

from chatlens.llm import jobs
from chatlens.llm.language_id import (
    fit_language_identifier,
    identify_languages,
    filter_by_language,
)
from chatlens.llm.tables import read_table
from tests.llm.corpora import TextGenerator, documents
from tests.support import data_folder, to_sorted_rows

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
# Synthetic languages; those in the same family differ by a single syllable.
SYLLABLES = {
    "da": "sk ver hul og æ",
    "no": "sk ver hul og kj",
    "sv": "sk ver hul og ä",
    "es": "la men ti co ñ",
    "pt-BR": "la men ti co ão",
    "ka": "ა ბე გი დო",
}


def make_labelled_rows(seed, rows_per_lang):
    generators = {
        lang: TextGenerator(seed, syllables.split())
        for lang, syllables in SYLLABLES.items()
    }
    return [
        (n, generators[lang].prose(25), lang)
        for n, lang in enumerate(list(SYLLABLES) * rows_per_lang)
    ]


@pytest.fixture(scope="module")
def training(spark):
    invalid_rows = [(None, None, "da"), (900, "123", "xx"), (901, "untagged", None)]
    return documents(spark, make_labelled_rows(20, 30) + invalid_rows, LABELLED_SCHEMA)


@pytest.fixture(scope="module")
def model(training):
    return fit_language_identifier(training, examples_per_language=25)


def test_trains_classifiers_across_and_within_families(model):
    assert model.families == {
        "germanic": ["da", "no", "sv"],
        "only ka": ["ka"],
        "romance": ["es", "pt-BR"],
    }
    assert sorted(scope for scope, _, _ in model.machines) == [""] * 3 + [
        "germanic"
    ] * 3 + ["romance"]


def test_distinguishes_closely_related_languages(spark, model):
    rows = make_labelled_rows(21, 20)
    predictions = to_sorted_rows(
        identify_languages(documents(spark, [row[:2] for row in rows]), model)
    )
    assert [lang for _, lang, _ in predictions] == [lang for _, _, lang in rows]
    assert all(0.5 < score <= 1 for _, _, score in predictions)


def test_model_is_invariant_to_partitioning_and_duplicates(training, model):
    refitted = fit_language_identifier(
        training.union(training).repartition(5), examples_per_language=25
    )
    assert all(
        np.array_equal(refitted.machines[name], weights)
        for name, weights in model.machines.items()
    )


def test_handles_edge_case_rows(spark, model):
    spanish = TextGenerator(22, SYLLABLES["es"].split()).prose(200_000)
    docs_df = documents(
        spark,
        [
            (None, spanish[:300]),
            (1, None),
            (2, ""),
            (3, "12 + 3 😀"),
            (4, spanish),
            (4, spanish),
        ],
    )
    predictions = to_sorted_rows(identify_languages(docs_df, model))
    assert [lang for _, lang, _ in predictions] == [
        "es",
        "und",
        "und",
        "und",
        "es",
        "es",
    ]
    assert [score for _, _, score in predictions[1:4]] == [0, 0, 0]
    filtered_df = filter_by_language(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert to_sorted_rows(filtered_df.select("doc_id")) == [(None,), (4,), (4,)]
    assert filter_by_language(docs_df, model, wanted=["da"]).isEmpty()


def test_handles_empty_or_single_language_training_set(spark, training):
    docs_df = documents(spark, [(1, "word")])
    assert to_sorted_rows(
        identify_languages(docs_df, fit_language_identifier(training.limit(0)))
    ) == [(1, "und", 0)]
    swedish_model = fit_language_identifier(training.filter("lang = 'sv'"))
    assert to_sorted_rows(identify_languages(docs_df, swedish_model)) == [(1, "sv", 1)]
    assert identify_languages(documents(spark, []), swedish_model).isEmpty()


def test_job_is_accurate_on_held_out_documents(spark):
    data_dir = data_folder("sf0.01")
    rows = (
        jobs.document_languages(spark, data_dir)
        .join(read_table(spark, data_dir, "documents"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.97
