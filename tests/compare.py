"""Compare Spark and DuckDB results as multisets of rows with matching column names and types."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from adledger.plans import duckdb_sql as plans_sql
from adledger.quality import duckdb_sql as quality_sql
from adledger.registry import all_queries
from adledger.reports import duckdb_sql as reports_sql
from adledger.sources.schemas import ALL_TABLES
from adledger.streaming import duckdb_sql as streaming_sql

SQL_BY_QUERY = {
    name: getattr(module, name.upper())
    for name in all_queries()
    for module in (plans_sql, quality_sql, reports_sql, streaming_sql)
    if hasattr(module, name.upper())
}


def run_sql(sql: str, folder: str | Path) -> pa.Table:
    """Run a DuckDB query with the tables in `folder` registered as views."""
    with duckdb.connect() as connection:
        for spec in ALL_TABLES:
            path = Path(folder) / f"{spec.name}.parquet"
            if path.exists():
                files = f"{path}/**/*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {spec.name} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def row_counts(df: DataFrame) -> Counter:
    return Counter(_to_tuples(df.toArrow()))


def _is_close(left: float | None, right: float | None) -> bool:
    if left is None or right is None:
        return left is right
    return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order. Only floats are compared with a tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    actual_counts, expected_counts = (
        Counter(_to_tuples(table.drop_columns(float_columns)))
        for table in (actual, expected)
    )
    unexpected = list((actual_counts - expected_counts).items())
    missing = list((expected_counts - actual_counts).items())
    assert (unexpected[:3], missing[:3]) == (
        [],
        [],
    ), f"{len(unexpected)} rows too many, {len(missing)} missing"
    if float_columns:
        sort_keys = [
            (name, "ascending")
            for name in sorted(actual.column_names, key=float_columns.__contains__)
        ]
        row_pairs = zip(
            *(
                _to_tuples(table.sort_by(sort_keys).select(float_columns))
                for table in (actual, expected)
            )
        )
        assert [pair for pair in row_pairs if not all(map(_is_close, *pair))][:3] == []


def assert_matches_sql(df: DataFrame, sql: str, folder: str | Path) -> None:
    assert_same_rows(df.toArrow(), run_sql(sql, folder))
