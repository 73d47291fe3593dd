"""Helpers to conform DataFrames to table schemas and check constraints that Parquet cannot enforce."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructField, StructType

from adledger.sources.schemas import TableSpec


class ConstraintError(ValueError):
    """Raised when a not-null or unique key constraint is violated."""


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as run counts, using Arrow to avoid Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, spec: TableSpec) -> DataFrame:
    return conform_to_schema(spark.range(0).select().where("false"), spec)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def defaults_to_zero(field: StructField) -> bool:
    """Return True for required numeric fields, which default to 0 when absent. Explicit nulls are not replaced."""
    return not field.nullable and isinstance(field.dataType, NumericType)


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select and cast the table's columns in schema order, using defaults for any missing from `df`."""
    input_types = {field.name: field.dataType for field in df.schema}

    def build_column_sql(field: StructField) -> str:
        name = quoted(field.name)
        default = "0" if defaults_to_zero(field) else "NULL"
        value_sql = name if field.name in input_types else default
        if input_types.get(field.name) != field.dataType:
            value_sql = f"CAST({value_sql} AS {field.dataType.simpleString()})"
        return f"{value_sql} AS {name}"

    return df.selectExpr(*map(build_column_sql, spec.fields))


def enforce_not_null(
    df: DataFrame, spec: TableSpec, condition: str = "true"
) -> DataFrame:
    """Add inline checks that fail the action if a row matching `condition` has a null in a required column.

    This validates a write without an extra pass over the data.
    """

    def build_null_check_sql(name: str) -> str:
        error_sql = f"raise_error('{spec.name}.{name} must not be null')"
        return f"if({name} IS NULL AND {condition}, {error_sql}, {name}) AS {name}"

    return df.selectExpr(
        *(
            (
                build_null_check_sql(name)
                if name in spec.required_columns
                else quoted(name)
            )
            for name in df.columns
        )
    )


def null_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per null in a required column. File statistics let the scan skip data without nulls."""
    required_columns = spec.required_columns
    null_columns_sql = ", ".join(
        f"if({name} IS NULL, '{name}', NULL)" for name in required_columns
    )
    return df.where(
        " OR ".join(f"{name} IS NULL" for name in required_columns)
    ).selectExpr(
        f"'{spec.name}' AS table_name",
        "'not_null' AS rule_name",
        f"explode(array_compact(array({null_columns_sql}))) AS column_name",
    )


def key_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per duplicated value of the table's unique key."""
    duplicate_keys_df = df.groupBy(*spec.key).count().where("count > 1")
    return duplicate_keys_df.selectExpr(
        f"'{spec.name}' AS table_name",
        "'unique' AS rule_name",
        f"'{', '.join(spec.key)}' AS column_name",
    )


def count_violations(tables: Sequence[tuple[TableSpec, DataFrame]]) -> DataFrame:
    """Count constraint violations by table, rule and column, omitting those with none."""
    null_violation_dfs = [null_violations(df, spec) for spec, df in tables]
    key_violation_dfs = [key_violations(df, spec) for spec, df in tables if spec.key]
    violations_df = union_all(null_violation_dfs + key_violation_dfs)
    return violations_df.groupBy("table_name", "rule_name", "column_name").agg(
        F.count("*").alias("violations")
    )


def validate_constraints(tables: Sequence[tuple[TableSpec, DataFrame]]) -> None:
    """Validate all tables in one job and raise `ConstraintError` listing every violated constraint."""
    violations = sorted(count_violations(tables).collect())
    if violations:
        raise ConstraintError(
            "; ".join(
                f"{table}.{column} breaks {rule} ({count})"
                for table, rule, column, count in violations
            )
        )
