"""Helpers for building test inputs and comparing results."""

import math
from collections.abc import Iterable, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mailsieve.sources.tables import SCHEMAS, table_path


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a table from the data directory as a list of dicts."""
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def write_rows(path: str | Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_files(root: Path, contents: dict[str, bytes]) -> None:
    """Write files under the root directory, creating parent directories as needed."""
    for path, content in contents.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in the data directory."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            if Path(table_path(data_dir, table_name)).exists():
                connection.execute(
                    f"CREATE VIEW {table_name} AS SELECT * FROM '{table_path(data_dir, table_name)}'"
                )
        return connection.sql(query).to_arrow_table()


def as_tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Convert a DataFrame, Arrow table or iterable of rows to a list of tuples of Python values."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two results contain the same rows, ignoring order and comparing floats within a tolerance."""
    actual, expected = (
        sorted(as_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row!r:.600} differs from {expected_row!r:.600}"
    assert len(actual) == len(expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, float | list | None)
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
