"""Helpers for comparing Spark results with expected rows and DuckDB results."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyline.sources.schemas import SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return rows sorted by non-double columns, so floating-point noise cannot affect the order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns or table.column_names)
    sort_indices = [
        i for i, dtype in enumerate(table.schema.types) if dtype != pa.float64()
    ]
    records = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        records, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, with a relative tolerance of 1e-9 for doubles."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(rows(actual), rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


@contextmanager
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable automatic broadcast joins to simulate production-sized tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def rows_with_floats(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return ``rows`` with decimals converted to floats, for comparison with float literals."""
    return [
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in rows(result, *columns)
    ]
