"""Helpers for comparing Spark results with expected rows and with DuckDB."""

import io
import math
import os
import re
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def get_sample_folder(name: str) -> str:
    """Return the path of the named sample dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the sample data sets sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the folder's Parquet tables registered as views."""
    connection = duckdb.connect()
    for table_path in Path(folder).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def query(folder: str, statement: str) -> list[tuple]:
    """Run ``statement`` in DuckDB against the folder's tables and return the rows."""
    return connect(folder).sql(statement).fetchall()


def _sort_key(row: tuple) -> tuple:
    return [repr(value) for value in row if not isinstance(value, float)], repr(row)


def assert_rows(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a relative ``tolerance``."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        for a, b in zip(actual_row, expected_row, strict=True):
            both_floats = isinstance(a, float) and isinstance(b, float)
            assert (
                math.isclose(a, b, rel_tol=tolerance) if both_floats else a == b
            ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame, folder: str, statement: str) -> None:
    """Assert that ``actual`` matches the column names, types and rows of ``statement`` run in DuckDB."""
    expected = connect(folder).sql(statement)
    expected_types = [
        DUCKDB_TYPES.get(str(data_type), str(data_type).lower())
        for data_type in expected.types
    ]
    assert actual.dtypes == list(zip(expected.columns, expected_types))
    assert_rows(actual, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def measure_shuffle_bytes(df: DataFrame) -> float:
    """Execute ``df`` and return its total uncompressed shuffle size in bytes."""
    df.collect()
    bytes_per_unit = {"B": 1, "KiB": 2**10, "MiB": 2**20, "GiB": 2**30}
    sizes = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=([\d.]+) (\w+)",
        get_physical_plan(df),
    )
    return sum(float(size) * bytes_per_unit[unit] for size, unit in sizes)
