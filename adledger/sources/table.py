"""A typed Parquet table, partitioned by date and, for finer-grained updates, by section (see `sections`).

Parquet has no UPDATE or DELETE, so a change overwrites only the affected partitions. Rows derived from the
table itself follow write-audit-publish: they are first written to a staging directory next to the table,
so that if a run fails during the overwrite, the next run can complete it. Concurrent writers to the same
table are not supported.
"""

from __future__ import annotations

import hashlib
import json
import logging
import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import date
from functools import partial
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, to_date

from adledger.functions.times import on_dates
from adledger.session import run_concurrently
from adledger.sources.files import FileSystem
from adledger.sources.frames import (
    conform_to_schema,
    create_empty_df,
    quoted,
    enforce_not_null,
    validate_constraints,
)
from adledger.sources.schemas import BATCH_ID, TableSpec
from adledger.sources.sections import (
    SECTION,
    WHOLE,
    Scope,
    SectionPartition,
    closed_dates,
    get_scope_dates,
    get_section_partitions,
)

log = logging.getLogger(__name__)

# Spark's readers ignore names that start with an underscore or a dot.
VISIBLE_FILE_GLOB = "[^_.]*"
STAGING_DIR = "_staged"
APPLIED = "_applied"
PURGE_MARKER = "_purged_before"
APPROVED_FILE = "approved.json"
PUBLISHED_FILE = "published.json"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Each task writes one file per table partition it holds. Up to this many partitions, small files are not a problem.
SMALL_PARTITION_COUNT = 4


def distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Return the sorted distinct dates in a date or timestamp column. Collects at most one row per calendar day."""
    return sorted(
        day for (day,) in df.select(to_date(column)).dropna().distinct().collect()
    )


def _glob_alternatives(names: Iterable[object]) -> str:
    return "{" + ",".join(map(str, names)) + "}"


def _in_list_sql(expr: str, values: Iterable[object]) -> str:
    literals = ", ".join(f"'{value}'" for value in values)
    return f"string({expr}) IN ({literals})" if literals else "false"


class Table:
    """A Parquet table defined by `spec` and stored at `path`.

    Reads also support a single file or an unpartitioned directory, since feeds are often delivered that way.
    """

    def __init__(self, spark: SparkSession, spec: TableSpec, path: str):
        self.spark = spark
        self.spec = spec
        self.path = path
        self._files = FileSystem(spark, path)

    # Reads

    def exists(self) -> bool:
        return self._files.exists(self.path)

    def is_new(self) -> bool:
        """Return whether no rows have been written since the table was created or truncated."""
        return not self._files.first_match(f"{self.path}/{VISIBLE_FILE_GLOB}")

    def read(self, scope: Scope | None = None, *, undated: bool = False) -> DataFrame:
        """Read the dates and section partitions in `scope`, or the whole table. Other partitions are not listed.

        Set `undated` to include rows with a null date, so that validation can detect them. A table with no
        date partitioning is always read in full, as is a date that is not split into sections.
        """
        reader = self.spark.read.schema(self.spec.schema)
        if scope is None or self.spec.dated_by is None:
            return self._declared_columns(reader.parquet(self.path))
        if not self._is_laid_out():
            return self.read().filter(
                self.on_dates(get_scope_dates(scope), undated=undated)
            )
        folders = [
            *self._folders(scope),
            *(self._files.matches(self._partition(NULL_PARTITION)) if undated else []),
        ]
        if not folders:
            return create_empty_df(self.spark, self.spec)
        return self._declared_columns(
            reader.option("basePath", self.path).parquet(*folders)
        )

    def read_stream(self, **options: object) -> DataFrame:
        """Read the table as a file stream. `options` are passed to Spark's file source."""
        parent_dir, name = self.path.rsplit("/", 1)
        # The file source requires a directory or a glob, so a single file is passed as a glob.
        path = (
            f"{parent_dir}/{{{name}}}" if self._files.is_file(self.path) else self.path
        )
        reader = self.spark.readStream.schema(self.spec.stored_schema).options(
            **options
        )
        return self._declared_columns(reader.parquet(path))

    def on_dates(self, dates: Collection[date], *, undated: bool = False) -> Column:
        """Build a predicate on this table's schema that matches rows on the given dates."""
        date_col = self.spec.dated_by
        if date_col == self.spec.date_partition and dates:
            condition = F.expr(
                f"{date_col} IN (" + ", ".join(f"DATE '{day}'" for day in dates) + ")"
            )
        else:
            condition = on_dates(col(date_col), dates)
        return condition | isnull(date_col) if undated else condition

    def within(self, scope: Scope) -> Column:
        """Build a predicate on this table's schema that matches rows in the partitions `read(scope)` covers."""
        full_dates, partitions = self._resolved(scope)
        partition_expr = f"concat(to_date({self.spec.dated_by}), {self.spec.section})"
        return self.on_dates(full_dates) | F.expr(
            _in_list_sql(
                partition_expr, (f"{day}{section}" for day, section in partitions)
            )
        )

    def slots_of(self, df: DataFrame) -> list[SectionPartition]:
        """Return the section partitions that `df` maps to. A new date that is already closed will be sealed."""
        count_rows = (
            df.groupBy(to_date(self.spec.dated_by), F.expr(self.spec.section))
            .count()
            .collect()
        )
        row_counts = {
            SectionPartition(day, section): count
            for day, section, count in count_rows
            if day is not None
        }
        sealed = self.sealed_dates(row_counts) | (
            closed_dates(row_counts) - set(self.partition_dates())
        )
        return sorted(
            {
                SectionPartition(day, WHOLE if day in sealed else section)
                for day, section in row_counts
            }
        )

    def has_rows(self, scope: Scope) -> bool:
        """Return whether the scope contains any data files."""
        return any(map(self._first_file, self._folders(scope)))

    def partition_dates(self) -> list[date]:
        """List the partition dates without scanning any data."""
        return sorted(
            map(self._date_of, self._files.matches(self._partition("[0-9]*")))
        )

    def sealed_dates(self, scope: Scope | None = None) -> set[date]:
        """Return the sealed dates (those stored as a single section) in the scope or the whole table."""
        pattern = self._partition(
            "[0-9]*" if scope is None else _glob_alternatives(get_scope_dates(scope))
        )
        return set(
            map(self._date_of, self._files.matches(f"{pattern}/{SECTION}={WHOLE}"))
        )

    def was_cleared(self, day: date) -> bool:
        """Return whether the date's partition exists but all its rows have been deleted."""
        return self._files.exists(self._partition(day)) and not self._first_file(
            self._partition(day)
        )

    def versions(self) -> dict[date | None, str]:
        """Return a hash of each date's file paths for change detection. Files without a date are keyed by None."""
        files_by_date = defaultdict(list)
        for path in self.read().inputFiles():
            files_by_date[self._date_of(path)].append(path)
        return {
            day: hashlib.sha256(" ".join(sorted(paths)).encode()).hexdigest()
            for day, paths in files_by_date.items()
        }

    # Direct writes, for data not derived from this table

    def create(self) -> None:
        """Create the table if it does not exist. An empty directory reads as zero rows with the declared schema."""
        self._files.make_folder(self.path)
        if self.spec.dated_by and (
            self._files.is_file(self.path) or not (self.is_new() or self._is_laid_out())
        ):
            layout = "date and section" if self.spec.section else "date"
            raise ValueError(
                f"{self.path} is not stored by {layout}; load it into a warehouse to change it"
            )

    def load(self, df: DataFrame, sealed_before: date | None = None) -> None:
        """Overwrite the whole table with `df`, storing each date before `sealed_before` as a single section."""
        self._require_unique_keys(df)
        section_expr = self._section(
            f"to_date({self.spec.dated_by}) < DATE '{sealed_before or date.min}'"
        )
        self._overwrite(self._rebalanced(df, section_expr), section_expr, "static")

    def append(
        self, df: DataFrame, partitions: Scope | None = None, *, gather: bool = True
    ) -> None:
        """Append `df`, creating the table if needed and rejecting duplicate keys. `partitions` is `slots_of(df)`, if known.

        Set `gather=False` to skip the shuffle when `df` is already well partitioned, for example by time range.
        """
        if self.spec.key:
            self._require_unique_keys(
                df
                if self.is_new()
                else self.read().unionByName(conform_to_schema(df, self.spec))
            )
        # A unique attempt ID prevents the commit from picking up task output left by an interrupted append.
        attempt_options = {"mapreduce.job.application.attempt.id": uuid4().int % 2**31}
        writer = self._writer(
            self.gathered(df, partitions) if gather else df,
            self._section_in(partitions),
        )
        writer.options(**attempt_options).mode("append").parquet(self.path)

    def put_batch(
        self, df: DataFrame, batch_id: int
    ) -> list[date] | list[SectionPartition]:
        """Write a micro-batch to a `by_batch` table idempotently: a replay overwrites the earlier write.

        Returns the batch's section partitions, or its dates if the table has no sections. Purged dates are
        excluded, because results cannot be recomputed from the few rows that arrived after the purge.
        """
        partitions = self.slots_of(df) if self.spec.section else None
        batch_df = self.gathered(df, partitions).withColumn(BATCH_ID, lit(batch_id))
        self._overwrite(batch_df, self._section_in(partitions), "dynamic")
        if partitions is None:
            partitions = sorted(
                map(
                    self._date_of,
                    self._files.matches(
                        f"{self._partition('*')}/{BATCH_ID}={batch_id}"
                    ),
                )
            )
        markers = self._files.matches(f"{self.path}/{PURGE_MARKER}/*")
        purge_cutoff = max(
            (date.fromisoformat(marker.rsplit("/", 1)[1]) for marker in markers),
            default=date.min,
        )
        return [
            partition
            for partition in partitions
            if get_scope_dates([partition])[0] >= purge_cutoff
        ]

    def replace(self, df: DataFrame, scope: Scope | None = None) -> None:
        """Overwrite the scope, or the whole table, with `df`. Partitions that receive no new rows are emptied.

        All rows must fall within the scope. They are written without a shuffle; see `gathered`.
        """
        section_expr = self._section_in(scope)
        if scope is None:
            self._overwrite(df, section_expr, "static")
            return
        if dates_to_seal := _whole_section_dates(scope):
            self.clear_dates(dates_to_seal - self.sealed_dates(dates_to_seal))
        old_files = {
            folder: self._first_file(folder) for folder in self._folders(scope)
        }
        self._overwrite(df, section_expr, "dynamic")
        # Dynamic partition overwrite skips partitions with no new rows, so clear their stale files.
        self._clear(
            [
                folder
                for folder, file in old_files.items()
                if file and self._files.exists(file)
            ]
        )

    def clear_dates(self, dates: Collection[date]) -> None:
        """Truncate the partitions for the given dates."""
        self._clear(
            list(
                filter(
                    self._first_file,
                    self._files.matches(self._partition(_glob_alternatives(dates))),
                )
            )
        )

    def purge(self, cutoff: date) -> list[date]:
        """Permanently clear the dates before `cutoff` and return them."""
        expired_dates = [
            day
            for day in self.partition_dates()
            if day < cutoff and not self.was_cleared(day)
        ]
        self._files.touch(f"{self.path}/{PURGE_MARKER}/{cutoff}")
        self.clear_dates(expired_dates)
        return expired_dates

    def gathered(self, df: DataFrame, scope: Scope | None = None) -> DataFrame:
        """Rebalance `df` for writing, so a small partition goes to one task and a large one is split across many.

        Data scanned directly from the table, or spanning only a few partitions, does not need rebalancing.
        """
        has_few_partitions = scope is not None and len(scope) <= SMALL_PARTITION_COUNT
        if has_few_partitions and (
            not self.spec.section
            or all(isinstance(item, SectionPartition) for item in scope)
        ):
            return df
        return self._rebalanced(df, self._section_in(scope))

    # Staged writes, for data derived from this table

    @contextmanager
    def rewriting(
        self,
        df: DataFrame,
        scope: Scope | None,
        *,
        keep: str = "true",
        label: str | None = None,
    ) -> Iterator[DataFrame]:
        """Stage `df`, yield the staged copy for auditing, then publish it with `replace`.

        Args:
            df: the replacement data, which may have extra columns.
            scope: the dates and section partitions to overwrite, or None for the whole table.
            keep: a SQL predicate that selects the staged rows to publish.
            label: an idempotency key for a change that must be applied only once; see `has_applied`.

        If the data violates a constraint or the `with` block raises, the table is unchanged. Once the block exits
        the change is committed: if publishing is interrupted, `recover` completes it.
        """
        with self._files.own_folder(self._staging) as staging_dir:
            enforce_not_null(df, self.spec, keep).write.parquet(f"{staging_dir}/rows")
            staged_df = self.spark.read.schema(df.schema).parquet(f"{staging_dir}/rows")
            self._require_unique_keys(staged_df.filter(keep))
            yield staged_df
            manifest = {
                "scope": None if scope is None else self._written_out(scope),
                "keep": keep,
                "label": label,
            }
            self._files.write_text(
                f"{staging_dir}/{APPROVED_FILE}", json.dumps(manifest)
            )
            self._publish(staging_dir, staged_df, **manifest)

    def rewrite(
        self, df: DataFrame, scope: Scope | None, *, label: str | None = None
    ) -> None:
        """Stage and publish `df` without an audit step; see `rewriting`."""
        with self.rewriting(df, scope, label=label):
            log.debug("staged a change to %s", self.spec.name)

    def has_applied(self, label: str) -> bool:
        """Return whether the change with this label has been applied, so that a replay can be skipped."""
        return self._files.exists(self._marker(label))

    def mark_applied(self, label: str) -> None:
        self._files.touch(self._marker(label))

    def recover(self) -> None:
        """Publish any change that an earlier run approved but did not finish. Its staged data is not deleted."""
        for manifest_path in self._files.matches(f"{self._staging}/*/{APPROVED_FILE}"):
            staging_dir = manifest_path.rsplit("/", 1)[0]
            log.warning(
                "completing an interrupted change to %s from %s",
                self.spec.name,
                staging_dir,
            )
            manifest = json.loads(self._files.read_text(manifest_path))
            self._publish(
                staging_dir, self.spark.read.parquet(f"{staging_dir}/rows"), **manifest
            )

    def _publish(
        self,
        staging_dir: str,
        staged_df: DataFrame,
        scope: list[list] | None,
        keep: str,
        label: str | None,
    ) -> None:
        self.replace(
            staged_df.filter(keep),
            None if scope is None else [_parse_partition(*item) for item in scope],
        )
        if label is not None:
            self.mark_applied(label)
        self._files.rename(
            f"{staging_dir}/{APPROVED_FILE}", f"{staging_dir}/{PUBLISHED_FILE}"
        )

    def _written_out(self, scope: Scope) -> list[list[str]]:
        """Serialize a scope to JSON values. Includes its sealed dates, which may be undetectable after a partial write."""
        sealed = (
            get_section_partitions(self.sealed_dates(scope), WHOLE)
            if self.spec.section
            else []
        )
        return [
            list(map(str, item)) if isinstance(item, SectionPartition) else [str(item)]
            for item in (*scope, *sealed)
        ]

    def _require_unique_keys(self, df: DataFrame) -> None:
        if self.spec.key:
            key_spec = replace(
                self.spec,
                fields=tuple(
                    field for field in self.spec.fields if field.name in self.spec.key
                ),
            )
            validate_constraints([(key_spec, conform_to_schema(df, key_spec))])

    def _overwrite(self, df: DataFrame, section_expr: str | None, mode: str) -> None:
        self._writer(df, section_expr).mode("overwrite").option(
            "partitionOverwriteMode", mode
        ).parquet(self.path)

    def _clear(self, folders: list[str]) -> None:
        def truncate_partition(folder: str) -> None:
            writer = empty_df.write.mode("overwrite").option(
                "partitionOverwriteMode", "static"
            )
            writer.partitionBy("unused").parquet(folder)

        if folders:
            # A partitioned write of an empty DataFrame produces no data files.
            empty_df = self.spark.sql("SELECT 0 AS value, 0 AS unused WHERE false")
            run_concurrently(
                self.spark, [partial(truncate_partition, folder) for folder in folders]
            )

    def _writer(self, df: DataFrame, section_expr: str | None) -> DataFrameWriter:
        spec = self.spec
        df = enforce_not_null(conform_to_schema(df, spec), spec)
        if spec.dated_by is None:
            return df.write
        if spec.date_partition != spec.dated_by:
            df = df.withColumn(spec.date_partition, to_date(spec.dated_by))
        if section_expr:
            df = df.withColumn(SECTION, F.expr(section_expr))
        return df.sortWithinPartitions(
            *spec.partitions, *spec.sorted_by
        ).write.partitionBy(spec.partitions)

    def _rebalanced(self, df: DataFrame, section_expr: str | None) -> DataFrame:
        if self.spec.dated_by is None:
            return df
        if not set(self.spec.columns) <= {*df.columns, BATCH_ID}:
            df = conform_to_schema(df, self.spec)
        keyed_df = df.withColumn(
            "_partition",
            F.expr(f"xxhash64(to_date({self.spec.dated_by}), {section_expr or 0})"),
        )
        return keyed_df.hint("rebalance", "_partition").drop("_partition")

    def _declared_columns(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*map(quoted, self.spec.columns))

    # Partition layout

    def _section(self, sealed_condition: str) -> str | None:
        """Return the SQL expression for a row's section, or None if the table has no sections."""
        return (
            self.spec.section
            and f"if({sealed_condition}, '{WHOLE}', {self.spec.section})"
        )

    def _section_in(self, scope: Scope | None) -> str | None:
        if not self.spec.section:
            return None
        sealed = self.sealed_dates(scope) | _whole_section_dates(scope or ())
        return self._section(
            _in_list_sql(f"to_date({self.spec.dated_by})", sorted(sealed))
        )

    def _resolved(self, scope: Scope) -> tuple[list[date], list[SectionPartition]]:
        """Split a scope into fully covered dates and the section partitions on its remaining dates."""
        partitions = {item for item in scope if isinstance(item, SectionPartition)}
        if not (partitions and self.spec.section):
            return get_scope_dates(scope), []
        full_dates = (
            (set(scope) - partitions)
            | _whole_section_dates(partitions)
            | self.sealed_dates(partitions)
        )
        return sorted(full_dates), sorted(
            partition for partition in partitions if partition.day not in full_dates
        )

    def _folders(self, scope: Scope) -> list[str]:
        """List a scope's existing section directories, or its date directories if the table has no sections."""
        full_dates, partitions = self._resolved(scope)
        patterns = [
            self._partition(_glob_alternatives(full_dates))
            + (f"/{SECTION}=*" if self.spec.section else "")
        ]
        for day in get_scope_dates(partitions):
            patterns.append(
                f"{self._partition(day)}/{SECTION}={_glob_alternatives(section for partition_day, section in partitions if partition_day == day)}"
            )
        return [
            folder for pattern in patterns for folder in self._files.matches(pattern)
        ]

    def _partition(self, day: date | str) -> str:
        return f"{self.path}/{self.spec.date_partition}={day}"

    def _date_of(self, path: str) -> date | None:
        match = re.search(
            rf"/{self.spec.name}\.parquet/{self.spec.date_partition}=([0-9-]{{10}})",
            path,
        )
        return match and date.fromisoformat(match[1])

    def _is_laid_out(self) -> bool:
        """Return whether the table is physically partitioned by date and, if the spec requires it, by section."""
        first_partition = self._files.first_match(self._partition("*"))
        return bool(first_partition) and not (
            self.spec.section
            and self._files.first_match(f"{first_partition}/*.parquet")
        )

    def _first_file(self, folder: str) -> str | None:
        return self._files.first_match(f"{folder}/{VISIBLE_FILE_GLOB}")

    @property
    def _staging(self) -> str:
        parent_dir, name = self.path.rsplit("/", 1)
        return f"{parent_dir}/{STAGING_DIR}/{name}"

    def _marker(self, label: str) -> str:
        return f"{self.path}/{APPLIED}/{quote(label, safe='')}.done"


def _whole_section_dates(scope: Iterable[date | SectionPartition]) -> set[date]:
    return {
        item.day
        for item in scope
        if isinstance(item, SectionPartition) and item.section == WHOLE
    }


def _parse_partition(day: str, section: str | None = None) -> date | SectionPartition:
    return (
        date.fromisoformat(day)
        if section is None
        else SectionPartition(date.fromisoformat(day), section)
    )
