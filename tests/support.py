"""Shared test helpers."""

import math
import os
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.operators.literals import create_literal_df


def data_folder(name: str) -> str:
    """Return the path of the named dataset directory under ``TEST_DATA_DIR``."""
    if not (root := os.environ.get("TEST_DATA_DIR")):
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(root, name)


def start_session(tmp_dir: Path, master: str = "local[*]") -> SparkSession:
    """Start a local Spark session in a time zone far from UTC to expose time zone dependencies."""
    return (
        SparkSession.builder.master(master)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(tmp_dir / "warehouse"))
        .config("spark.driver.memory", "6g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .getOrCreate()
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by value, with nulls first and floats compared to six decimal places."""

    def sort_key(row: tuple) -> list:
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(rows, key=sort_key)


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, sorted with ``sort_rows``."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names, (
        actual.schema.names,
        expected.schema.names,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema.types,
        expected.schema.types,
    )
    assert len(actual) == len(expected), (len(actual), len(expected))
    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_approx_equal, actual_row, expected_row)
        ), (actual_row, expected_row)


def _approx_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-12)
    return got == wanted


def evaluate_column_function(
    spark: SparkSession, function: Callable, inputs: Iterable, data_type: str = "string"
) -> dict:
    """Apply a column function and return a dict mapping each input to its result."""
    input_df = create_literal_df(
        spark, [(value,) for value in inputs], f"value {data_type}"
    ).repartition(2)
    table = input_df.select(
        "value", function(F.col("value")).alias("outcome")
    ).toArrow()
    return dict(zip(table["value"].to_pylist(), table["outcome"].to_pylist()))
