"""Sinks for results without a declared schema: named Parquet tables and CSV exports."""

from __future__ import annotations

from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StringType, StructType

from adledger.sources.schemas import ALL_TABLES, TableSpec
from adledger.sources.table import Table
from adledger.sources.warehouse import Warehouse

WriteMode = Literal["append", "replace", "fail"]
WRITE_MODES = get_args(WriteMode)

# Standard CSV: quotes are escaped by doubling, and whitespace and embedded line breaks are preserved.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class TableExistsError(FileExistsError):
    """Raised when a write in `fail` mode targets an existing table."""


def write_result(
    warehouse: Warehouse, table_name: str, df: DataFrame, mode: WriteMode = "append"
) -> Table:
    """Write a DataFrame to a named table, creating the table if needed.

    Source tables and the ledger keep their declared schema and layout; other tables use the DataFrame's schema.
    If the table exists, `append` adds the rows, `replace` overwrites it and `fail` raises an error.
    A write that would create a duplicate key is rejected and leaves the table unchanged.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {', '.join(WRITE_MODES)}, not {mode!r}")
    if not table_name.isidentifier():
        raise ValueError(f"{table_name!r} is not a table name")
    declared_specs = {spec.name: spec for spec in ALL_TABLES}
    spec = declared_specs.get(
        table_name, TableSpec(table_name, tuple(df.schema.toNullable().fields))
    )
    table = warehouse.table(spec)
    table.recover()
    table_existed = table.exists()
    if table_existed and mode == "fail":
        raise TableExistsError(f"table {table_name} exists")

    table.create()
    if table_existed and mode == "replace":
        table.rewrite(table.gathered(df), scope=None)
        return table
    if not (table_name in declared_specs or table.is_new()):
        existing_df = warehouse.spark.read.option("recursiveFileLookup", True).parquet(
            table.path
        )
        if dict(existing_df.dtypes) != dict(df.dtypes):
            raise ValueError(
                f"table {table_name} has the columns {existing_df.dtypes}, not {df.dtypes}"
            )
    table.append(df)
    return table


def write_csv(df: DataFrame, path: str, folder_by: str) -> None:
    """Write CSV files with a header, partitioned by `folder_by`, overwriting any previous export."""
    writer = df.hint("rebalance", folder_by).write.partitionBy(folder_by)
    writer.mode("overwrite").options(
        partitionOverwriteMode="static", quoteAll=True, **CSV_DIALECT
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a `write_csv` export. CSV conflates null and '', so empty strings read as '' if required, else null."""
    df = (
        spark.read.schema(schema)
        .options(multiLine=True, mode="FAILFAST", **CSV_DIALECT)
        .csv(path)
    )
    required_string_columns = [
        field.name
        for field in schema
        if not field.nullable and field.dataType == StringType()
    ]
    return df.withColumns(
        {name: coalesce(name, lit("")) for name in required_string_columns}
    ).select(schema.names)
