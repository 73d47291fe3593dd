"""Helpers for starting `foreachBatch` streaming queries that update a warehouse."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, struct
from pyspark.sql.streaming import StreamingQuery

from adledger.sources.frames import union_all
from adledger.sources.schemas import TableSpec
from adledger.sources.warehouse import Warehouse

CHECKPOINTS = "_checkpoints"
# By default, Spark ignores a new file whose timestamp is over a week older than the newest file it has seen.
ANY_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size limits for a stream.

    Attributes:
        every: trigger interval, such as "5 minutes". If unset, the stream processes the available files and stops.
        max_bytes: maximum bytes per batch, which prevents a backlog from becoming one oversized job.
        max_files: maximum files per batch. Overrides `max_bytes` when set.
    """

    every: str | None = None
    max_bytes: int = 256 * 2**30
    max_files: int | None = None

    def read(self, sources: Warehouse, spec: TableSpec) -> DataFrame:
        """Read a table as a stream using its declared schema."""
        rate_limit = (
            {"maxFilesPerTrigger": self.max_files}
            if self.max_files
            else {"maxBytesPerTrigger": self.max_bytes}
        )
        return sources.table(spec).read_stream(maxFileAge=ANY_FILE_AGE, **rate_limit)

    def read_together(
        self, sources: Warehouse, specs: Iterable[TableSpec]
    ) -> DataFrame:
        """Union several tables into one stream so that their sink has a single writer. See `select_table_rows`."""
        return union_all(
            self.read(sources, spec).select(struct("*").alias(spec.name))
            for spec in specs
        )


AVAILABLE_NOW = Pace()


def select_table_rows(batch_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select one table's rows from a micro-batch of `Pace.read_together`."""
    return batch_df.filter(isnotnull(spec.name)).select(f"{spec.name}.*")


def start(
    name: str,
    rows: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    target: Warehouse,
    pace: Pace,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `on_batch` for each micro-batch, checkpointing under `name` in the target warehouse.

    On restart, Spark replays the uncommitted batch with the same id and rows, so `on_batch` must be
    idempotent.
    """
    trigger_options = (
        {"processingTime": pace.every} if pace.every else {"availableNow": True}
    )
    return (
        rows.writeStream.foreachBatch(on_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", target.path(f"{CHECKPOINTS}/{name}"))
        .trigger(**trigger_options)
        .start()
    )
