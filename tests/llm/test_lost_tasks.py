"""Test task retries by killing workers after a task's work, including file writes, but before it reports success."""

import os
import uuid
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from unittest.mock import patch

from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame

from chatlens.llm import near_dedup, passage_dedup, suffix_dedup, token_files, warc
from tests.llm.corpora import TextGenerator, documents
from tests.support import start_session


def collect_operator_results(spark, table, folder):
    """Yield the name and sorted output rows of each operator that has multiple stages or writes files."""
    docs_df = spark.read.parquet(str(table))

    def round_trip_archives():
        pages_df = docs_df.selectExpr(
            "doc_id AS page_id",
            "'https://example.org/' || doc_id AS url",
            "text AS html",
        )
        warc.write_archives(pages_df, f"{folder}/archives")
        return warc.read_archives(spark, f"{folder}/archives").select(
            "page_id", "record_id", "refers_to", "payload"
        )

    def round_trip_token_files():
        token_files.write_token_files(docs_df, f"{folder}/tokens", end_id=2)
        return token_files.read_token_files(spark, f"{folder}/tokens")

    operators = {
        "archives": round_trip_archives,
        "tokens": round_trip_token_files,
        "classes": lambda: near_dedup.find_duplicate_clusters(docs_df),
        "passages": lambda: passage_dedup.find_repeated_passages(docs_df),
        "repeats": lambda: suffix_dedup.remove_repeats(docs_df),
    }
    for name, operator in operators.items():
        yield name, sorted(operator().toArrow().to_pylist(), key=str)


def outcomes_with_losses(table, folder):
    """Run the operators with injected task failures in a new session, as retries can only be enabled at startup."""
    original_map_in_arrow = DataFrame.mapInArrow
    failures_dir = folder / "losses"
    failures_dir.mkdir(parents=True)

    def flaky_map_in_arrow(df, func, schema):
        def crash_on_first_attempt(batches):
            yield from func(batches)
            if (
                TaskContext.get().partitionId()
                == TaskContext.get().attemptNumber()
                == 0
            ):
                (failures_dir / uuid.uuid4().hex).touch()
                os._exit(1)

        return original_map_in_arrow(df, crash_on_first_attempt, schema)

    with start_session(folder, "local[3,2]") as spark, patch.object(
        DataFrame, "mapInArrow", flaky_map_in_arrow
    ):
        return [
            (name, rows, len(list(failures_dir.iterdir())))
            for name, rows in collect_operator_results(spark, table, folder)
        ]


def test_task_retries_do_not_drop_or_duplicate_rows(spark, tmp_path):
    generator = TextGenerator(31)
    table_path = tmp_path / "documents"
    texts = [generator.prose(200) for _ in range(12)]
    texts += [
        texts[0],
        generator.edited(texts[1], [100]),
        f"{generator.prose(300)} {texts[2]}",
        None,
        "",
    ]
    documents(spark, enumerate(texts)).write.parquet(str(table_path))

    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        flaky_run = pool.submit(
            outcomes_with_losses, table_path, tmp_path / "disturbed"
        )
        expected, previous_failure_count = (
            dict(collect_operator_results(spark, table_path, tmp_path / "calm")),
            0,
        )
    for name, rows, failure_count in flaky_run.result():
        assert failure_count > previous_failure_count, name
        assert rows == expected[name] and len(rows) == len(texts), name
        previous_failure_count = failure_count
