"""Compare each job with its DuckDB reference query on sample data and edge cases."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from chatlens import jobs
from tests.odd_tables import write_edge_case_tables
from tests.support import assert_same_rows, data_folder, run_sql

JOBS = jobs.catalogue()


def find_sql_statement(name):
    module = f"{JOBS[name].__module__}_sql"
    if importlib.util.find_spec(module):
        return getattr(importlib.import_module(module), f"{name.upper()}_SQL", None)
    return None


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield result futures for the selected cases. They run concurrently because jobs on small inputs mostly wait."""
    folders = {
        "sample": data_folder("sf0.01"),
        "awkward": str(tmp_path_factory.mktemp("awkward")),
    }
    write_edge_case_tables(folders["awkward"])

    def run_job_and_sql(name, tables):
        return JOBS[name](spark, folders[tables]).toArrow(), run_sql(
            find_sql_statement(name), folders[tables]
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            inheritable_thread_target(spark)(run_job_and_sql), **case
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in JOBS if find_sql_statement(name)])
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_job_matches_reference_sql(results, name, tables):
    actual, expected = results[name, tables].result()
    assert len(expected) > 0
    assert_same_rows(actual, expected)
