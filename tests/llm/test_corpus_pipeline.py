import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

import corpus_pipeline
from chatlens.operators.literals import create_literal_df
from tests.llm.corpora import TextGenerator, documents
from tests.support import to_sorted_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def run(spark, data_dir, texts, benchmark_items):
    rows = [
        (doc_id, text, lang, None, text and len(text) or 0)
        for doc_id, (text, lang) in texts.items()
    ]
    documents(spark, rows + rows[:1], DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_literal_df(
        spark, enumerate(benchmark_items), "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/stages")


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    english = TextGenerator(23)
    french = TextGenerator(24, "eau oi ch ette gn è".split())
    texts = {
        n: (french.prose(150), "fr") if n % 2 else (english.prose(150), "en")
        for n in range(40)
    }
    passage = " ".join(texts[4][0].split()[20:80])
    benchmark_item = english.prose(20)
    unique_text = english.prose(100)
    texts |= {40: (None, "en"), 41: ("", None), 42: ("404 ...", "en")}
    texts |= {43: texts[0], 44: (english.edited(texts[2][0], [70]), "en")}
    texts |= {45: (f"{unique_text} {passage}", "en"), 46: (passage, "en")}
    texts |= {
        47: (f"{english.prose(90)} {benchmark_item}", "en"),
        48: (english.prose(30_000), None),
    }
    tokens_df = run(spark, tmp_path, texts, [benchmark_item, None])

    remaining_ids, input_dtypes = (
        set(texts),
        spark.read.parquet(f"{tmp_path}/documents.parquet").dtypes,
    )
    for (name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [{40, 41, 42}, {43, 44}, {46}, {47}]
    ):
        stage_df = spark.read.parquet(f"{tmp_path}/stages/{name}")
        remaining_ids -= dropped_ids
        assert stage_df.dtypes == input_dtypes
        assert {row.doc_id for row in stage_df.collect()} == remaining_ids
    expected = {doc_id: texts[doc_id][0] for doc_id in sorted(remaining_ids)} | {
        45: f"{unique_text} "
    }
    assert to_sorted_rows(stage_df.select("doc_id", "text", "n_chars")) == [
        (n, text, len(text)) for n, text in expected.items()
    ]
    assert to_sorted_rows(
        tokens_df.filter("n_tokens > 0").select("doc_id", "round_trip")
    ) == [(n, True) for n in expected]


@pytest.mark.parametrize("texts", [{}, {1: (None, None)}])
def test_handles_empty_or_null_only_corpus(spark, tmp_path, texts):
    tokens_df = run(spark, tmp_path, texts, [])
    assert tokens_df.isEmpty() and tokens_df.columns == [
        "doc_id",
        "token_ids",
        "n_tokens",
        "round_trip",
    ]


def test_language_stage_does_not_empty_unlabelled_corpus(spark):
    rows = [
        (1, TextGenerator(25).prose(80), None),
        (2, "404", None),
        (3, None, None),
        (None, "word", None),
    ]
    docs_df = documents(spark, rows, "doc_id bigint, text string, lang string")
    filtered_df = corpus_pipeline.identify_language(spark, docs_df, "")
    assert filtered_df.dtypes == docs_df.dtypes and to_sorted_rows(
        filtered_df.select("doc_id")
    ) == [(None,), (1,)]


def test_resume_runs_only_incomplete_stages(spark, tmp_path, monkeypatch):
    started_stages = []
    output_dir = str(tmp_path / "stages")

    def make_append_stage(letter):
        def run_stage(spark, docs_df, sf_dir):
            started_stages.append(letter)
            suffix = (
                F.raise_error("interrupted").cast("string")
                if started_stages == ["a", "b"]
                else F.lit(letter)
            )
            return docs_df.select("doc_id", F.concat("text", suffix).alias("text"))

        return letter, run_stage

    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_append_stage, "abc")))
    documents(spark, [(1, "x"), (2, "y")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    with pytest.raises(SparkRuntimeException, match="interrupted"):
        corpus_pipeline.run(spark, str(tmp_path), output_dir)
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, str(tmp_path), output_dir)
    for _ in range(2):
        assert to_sorted_rows(
            corpus_pipeline.run(spark, str(tmp_path), output_dir, resume=True)
        ) == [(1, "xabc"), (2, "yabc")]
        assert started_stages == ["a", "b", "b", "c"]
    assert sorted(path.name for path in (tmp_path / "stages").iterdir()) == [
        "a",
        "b",
        "b-2",
        "c",
    ]
