import pytest

from chatlens.llm import decontamination, jobs, jobs_sql
from chatlens.llm.decontamination import (
    ContainmentConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpora import TextGenerator, documents, get_executed_plan
from tests.support import assert_same_rows, data_folder, to_sorted_rows, run_sql

ITEMS_SCHEMA = "item_id bigint, text string"


@pytest.fixture(scope="module")
def corpus(spark):
    generator = TextGenerator(3)
    short = generator.prose(14)
    medium = generator.prose(54)
    long = generator.prose(300)
    words = medium.split()
    items = [
        (1, short),
        (2, medium),
        (2, medium),
        (None, long),
        (4, None),
        (5, " ... "),
        (6, "just three words"),
    ]
    rows = [
        (1, f"{generator.prose(15_000)} {short} {generator.prose(5_000)}"),
        (2, f"{generator.prose(40)} {', '.join(words).title()}!"),
        (3, " ".join(words[:44])),
        (4, " ".join(words[:43])),
        (5, f"{' '.join(words[27:])} {generator.prose(500)} {' '.join(words[:27])}"),
        (6, f"{short}\n{long}"),
        (6, f"{short}\n{long}"),
        (6, generator.prose(50)),
        (None, short),
        (7, None),
        (8, ""),
        (9, "Just three words."),
        (10, generator.prose(200)),
    ]
    return documents(spark, rows), documents(spark, items, ITEMS_SCHEMA)


def test_detects_full_split_and_threshold_matches(corpus, either_join):
    assert to_sorted_rows(find_contamination(*corpus)) == [
        (None, 1, 10, 10, 1.0),
        (1, 1, 10, 10, 1.0),
        (2, 2, 50, 50, 1.0),
        (3, 2, 50, 40, 0.8),
        (5, 2, 50, 46, 0.92),
        (6, None, 296, 296, 1.0),
        (6, 1, 10, 10, 1.0),
        (9, 6, 1, 1, 1.0),
    ]


def test_drops_only_contaminated_rows(corpus):
    clean_df = drop_contaminated(*corpus)
    assert clean_df.columns == corpus[0].columns
    assert to_sorted_rows(clean_df.select("doc_id")) == [(4,), (6,), (7,), (8,), (10,)]


def test_handles_empty_inputs(spark, corpus):
    assert find_contamination(documents(spark, []), corpus[1]).isEmpty()
    assert (
        drop_contaminated(corpus[0], documents(spark, [], ITEMS_SCHEMA)).count()
        == corpus[0].count()
    )


def test_smaller_items_get_longer_signatures():
    assert [ContainmentConfig().min_hashes(size, 32) for size in (8, 16, 32, 1024)] == [
        53,
        30,
        19,
        7,
    ]


def test_plans_have_no_python_udfs_or_cross_joins(corpus, monkeypatch):
    plans, original_store = [], decontamination.store

    def capture_plan_and_store(df, *args):
        plans.append(get_executed_plan(df))
        return original_store(df, *args)

    monkeypatch.setattr("chatlens.workspace.store", capture_plan_and_store)
    monkeypatch.setattr(decontamination, "store", capture_plan_and_store)
    plans.append(get_executed_plan(drop_contaminated(*corpus)))
    assert len(plans) == 4
    assert not [
        node
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
        if node in "".join(plans)
    ]


def test_job_matches_exhaustive_shingle_join(spark):
    data_dir = data_folder("sf0.01")
    expected = run_sql(jobs_sql.BENCHMARK_CONTAMINATION_SQL, data_dir)
    assert len(expected) > 0
    assert_same_rows(jobs.benchmark_contamination(spark, data_dir), expected)
