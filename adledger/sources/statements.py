"""Run user-supplied Spark SQL from a string or file, with named `:name` parameters.

Spark binds the parameters, so values are never interpreted as SQL. `Warehouse.register_views` supplies the tables.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping
from os import PathLike
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from adledger.sources.files import FileSystem
from adledger.sources.frames import conform_to_schema, quoted, validate_constraints
from adledger.sources.scratch import materialize
from adledger.sources.table import Table

log = logging.getLogger(__name__)

Values = Mapping[str, object]

# Matches any leading comments and the INSERT INTO clause that precedes the query.
INSERT_PREFIX_PATTERN = re.compile(
    r"(?:\s|--[^\n]*|/\*.*?\*/)*+INSERT\s+INTO\s+(?:TABLE\s+)?`?(?P<table>\w+)`?\s*"
    r"(?:\((?P<columns>\s*`?\w+`?\s*(?:,\s*`?\w+`?\s*)*)\))?",
    re.IGNORECASE | re.DOTALL,
)


def read_sql(spark: SparkSession, path: str | PathLike) -> str:
    """Read a SQL file from a local path or URI. A missing file raises `FileNotFoundError`."""
    if "://" in str(path):
        return FileSystem(spark, str(path)).read_text(str(path))
    with open(path, encoding="utf-8") as file:
        return file.read()


def query(spark: SparkSession, sql: str, params: Values | None = None) -> DataFrame:
    """Run a parameterized query. An unbound parameter raises an error."""
    return spark.sql(sql, args=dict(params or {}))


def query_file(
    spark: SparkSession, path: str | PathLike, params: Values | None = None
) -> DataFrame:
    return query(spark, read_sql(spark, path), params)


def with_expressions(
    df: DataFrame, expressions: Mapping[str, str], params: Values | None = None
) -> DataFrame:
    """Add a column per SQL expression, using a temp view because Spark binds parameters only in full statements."""
    spark = df.sparkSession
    view_name = f"rows_{uuid4().hex}"
    columns_sql = ", ".join(
        f"({expr}\n) AS {quoted(name)}" for name, expr in expressions.items()
    )
    df.createTempView(view_name)
    try:
        return query(spark, f"SELECT *, {columns_sql} FROM {view_name}", params)
    finally:
        spark.catalog.dropTempView(view_name)


def execute(
    spark: SparkSession, sql: str, params: Values | None = None, *, table: str | Table
) -> int:
    """Run a CREATE, INSERT or other statement and return the number of rows written to `table`.

    `table` is either a Spark catalog table name or a warehouse `Table`. A warehouse table accepts only
    `INSERT INTO name [(columns)] query`, keeps its layout, and is left unchanged if a row violates a constraint.
    """
    if isinstance(table, Table):
        table_name = table.spec.name
        rows_written = _insert(table, sql, params)
    else:
        table_name = table
        rows_written = _run_in_catalog(spark, sql, params, table)
    log.info("statement on %s: %d rows affected", table_name, rows_written)
    return rows_written


def execute_file(
    spark: SparkSession,
    path: str | PathLike,
    params: Values | None = None,
    *,
    table: str | Table,
) -> int:
    return execute(spark, read_sql(spark, path), params, table=table)


def _run_in_catalog(
    spark: SparkSession, sql: str, params: Values | None, table: str
) -> int:
    """Run a statement and count the rows in the table's new files, since Spark does not report rows written."""

    def list_file_names() -> set[str]:
        paths = (
            spark.table(table).inputFiles() if spark.catalog.tableExists(table) else []
        )
        return {path.rsplit("/", 1)[1] for path in paths}

    existing_files = list_file_names()
    query(spark, sql, params)
    new_files = list_file_names() - existing_files
    return (
        spark.table(table).filter(col("_metadata.file_name").isin(new_files)).count()
        if new_files
        else 0
    )


def _insert(table: Table, sql: str, params: Values | None) -> int:
    """Run the query part of an INSERT and append its result, since Spark sees the table only as a view."""
    spec = table.spec
    prefix_match = INSERT_PREFIX_PATTERN.match(sql)
    if not prefix_match or prefix_match["table"].lower() != spec.name:
        raise ValueError(
            f"expected INSERT INTO {spec.name} [(columns)] followed by a query"
        )
    columns = (
        re.findall(r"\w+", prefix_match["columns"].lower())
        if prefix_match["columns"]
        else spec.columns
    )
    if unknown_columns := sorted(set(columns) - set(spec.columns)):
        raise ValueError(
            f"cannot insert into unknown columns: {', '.join(unknown_columns)}"
        )
    df = materialize(
        conform_to_schema(
            query(table.spark, sql[prefix_match.end() :], params).toDF(*columns), spec
        )
    )
    validate_constraints([(spec, df)])
    table.append(df)
    return df.count()
