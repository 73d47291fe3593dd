"""A directory of tables, each stored as `<name>.parquet`."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from adledger.functions.times import timestamp_lit
from adledger.sources.files import FileSystem
from adledger.sources.frames import create_empty_df, validate_constraints
from adledger.sources.schemas import ALL_TABLES, TableSpec
from adledger.sources.scratch import new_scratch_path
from adledger.sources.table import Table


@dataclass(frozen=True)
class Warehouse:
    """The tables under `root`. A job's source and target may be the same warehouse or different ones."""

    spark: SparkSession
    root: str
    received_before: datetime | None = None

    @classmethod
    def for_output(cls, spark: SparkSession, root: str | None = None) -> Warehouse:
        """Return the warehouse at `root`, defaulting to a new one in the cluster's shared scratch directory."""
        return cls(spark, root or new_scratch_path(spark))

    def as_of(self, cutoff: datetime) -> Warehouse:
        """Return a point-in-time view in which `read` excludes rows received at or after `cutoff`."""
        return replace(self, received_before=cutoff)

    def path(self, name: str) -> str:
        return f"{str(self.root).rstrip('/')}/{name}"

    def uri(self, name: str) -> str:
        """Return the fully qualified `path`, since a catalog resolves relative paths against its own directory."""
        return FileSystem(self.spark, self.path(name)).qualified(self.path(name))

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, spec, self.path(f"{spec.name}.parquet"))

    def open(self, spec: TableSpec) -> Table:
        """Open a table for writing, recovering any interrupted change and creating the table if it is missing."""
        table = self.table(spec)
        table.recover()
        table.create()
        return table

    def read(self, spec: TableSpec, dates: Collection[date] | None = None) -> DataFrame:
        """Read a table with its declared schema, optionally restricted to the given dates."""
        df = self.table(spec).read(dates)
        if self.received_before is None or "received_at" not in spec.columns:
            return df
        return df.filter(col("received_at") < timestamp_lit(self.received_before))

    def read_valid(self, spec: TableSpec) -> DataFrame:
        """Read a whole table and validate its constraints."""
        df = self.read(spec)
        validate_constraints([(spec, df)])
        return df

    def store(
        self, spec: TableSpec, df: DataFrame, dates: Collection[date] | None = None
    ) -> Table:
        """Overwrite a whole table, or only the given dates, with `df`."""
        table = self.open(spec)
        if dates is None:
            table.load(df)
        else:
            table.replace(table.gathered(df, dates), dates)
        return table

    def empty(self, spec: TableSpec) -> Table:
        """Truncate the table, creating it if it does not exist."""
        return self.store(spec, create_empty_df(self.spark, spec))

    def register_views(self, specs: Iterable[TableSpec] = ALL_TABLES) -> None:
        """Register each existing table as a temporary view of the same name."""
        for spec in specs:
            if self.table(spec).exists():
                self.read(spec).createOrReplaceTempView(spec.name)


def read_tables(spark: SparkSession, root: str, *specs: TableSpec) -> list[DataFrame]:
    """Read the given tables under `root` in full, in the order of `specs`."""
    return [Warehouse(spark, root).read(spec) for spec in specs]
