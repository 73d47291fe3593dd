"""Ingest a raw delivery into the typed source tables and quarantine invalid records."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    isnotnull,
    to_date,
    when,
)

from adledger.functions.logic import is_not_true
from adledger.functions.money import MONEY, money_sum
from adledger.operators.joins import lookup
from adledger.plans.hourly import FINISHED_RUNS, Run, RunReport, hourly_run
from adledger.session import run_concurrently
from adledger.sources import landing
from adledger.sources.frames import union_all
from adledger.sources.schemas import (
    COUNT,
    LANDING_RECORDS,
    LEDGER,
    MAPPING,
    SOURCE_TABLES,
    TableSpec,
    required,
)
from adledger.sources.scratch import sorted_into_files
from adledger.sources.table import Table
from adledger.sources.warehouse import Warehouse

QUARANTINE = LANDING_RECORDS.extended("quarantine", required("reason"))


def with_record_id(spec: TableSpec) -> TableSpec:
    """Extend a source table spec with `record_id`, which traces each row to its landing record."""
    return spec.extended(spec.name, required("record_id", COUNT))


@contextmanager
def checked_delivery(
    records: DataFrame,
    specs: Sequence[TableSpec] = SOURCE_TABLES,
    adding_to: Warehouse | None = None,
) -> Iterator[DataFrame]:
    """Yield all records, validated against the table specs and, if given, the existing keys in `adding_to`.

    Payloads are parsed once and the result is reused by all readers within the `with` block.
    """
    keyed_specs = [spec for spec in specs if spec.key]
    may_be_rejected = isnotnull("reason") | landing.is_feed_of(keyed_specs)
    validated_df = landing.validate_records(records, specs).withColumn(
        "payload", when(may_be_rejected, col("payload"))
    )
    with sorted_into_files(
        validated_df, expr("if(reason IS NULL, feed, 'rejected')")
    ) as staged_df:
        for spec in keyed_specs:
            existing_df = adding_to and adding_to.open(with_record_id(spec)).read()
            staged_df = landing.reject_duplicate_keys(staged_df, spec, existing_df)
        yield staged_df


def _split_by_table(
    validated_df: DataFrame, specs: Sequence[TableSpec]
) -> list[tuple[TableSpec, DataFrame]]:
    accepted = [
        (with_record_id(spec), landing.accepted_rows(validated_df, spec))
        for spec in specs
    ]
    return [*accepted, (QUARANTINE, landing.rejected_records(validated_df))]


def reload_sources(records: DataFrame, target: Warehouse) -> None:
    """Overwrite the six source tables and the quarantine table with a delivery.

    Required columns, types and the mapping's key are validated for every record before any table is truncated.
    """
    with checked_delivery(records) as validated_df:
        reload_tasks = [
            partial(target.store, spec, df)
            for spec, df in _split_by_table(validated_df, SOURCE_TABLES)
        ]
        run_concurrently(target.spark, reload_tasks)


def quarantine_records(records: DataFrame, target: Warehouse) -> Table:
    """Overwrite the quarantine table with a delivery's rejected records, without loading the valid ones."""
    with checked_delivery(records) as validated_df:
        return target.store(QUARANTINE, landing.rejected_records(validated_df))


def filter_fact_records(records: DataFrame) -> DataFrame:
    """Exclude mapping records, since resolving duplicate line item keys requires the full delivery."""
    return records.filter(is_not_true(landing.is_feed_of([MAPPING])))


def append_records(
    records: DataFrame, target: Warehouse, specs: Sequence[TableSpec] = SOURCE_TABLES
) -> None:
    """Append a delivery to the source tables and the quarantine table, skipping records already stored.

    The load is idempotent, so it is safe to rerun after a redelivery or a partial failure.
    Existing mapping rows are never updated: a record for an existing line item is quarantined.
    """
    with checked_delivery(records, specs, adding_to=target) as validated_df:
        append_tasks = [
            partial(_append_new_records, target.open(spec), df)
            for spec, df in _split_by_table(validated_df, specs)
        ]
        run_concurrently(target.spark, append_tasks)


def _append_new_records(table: Table, rows: DataFrame) -> None:
    """Append rows whose `record_id` is not already in the table.

    A duplicate has the same date as its original, so only the incoming dates and ID range are scanned.
    """
    if not table.is_new():
        date_col = to_date(table.spec.dated_by or "received_at")
        dates, min_id, max_id = rows.agg(
            collect_set(date_col), F.min("record_id"), F.max("record_id")
        ).first()
        if not dates:
            return
        existing_ids_df = (
            table.read(dates)
            .select("record_id")
            .filter(col("record_id").between(min_id, max_id))
        )
        rows = rows.join(existing_ids_df, "record_id", "left_anti")
    table.append(rows)


def load_summary(
    target: Warehouse, specs: Sequence[TableSpec], by_received_date: bool = False
) -> DataFrame:
    """Summarize stored data per feed: `loaded_rows`, `rejected_rows` and `amount` (total loaded price or revenue)."""
    date_exprs = ["to_date(received_at) AS received_date"] if by_received_date else []
    loaded_dfs = [
        target.read(spec).selectExpr(
            f"'{spec.name}' AS feed",
            *date_exprs,
            f"CAST({spec.amount or 0} AS {MONEY}) AS amount",
        )
        for spec in specs
    ]
    rejected_df = target.read(QUARANTINE).selectExpr("feed", *date_exprs, "reason")
    return (
        union_all([*loaded_dfs, rejected_df])
        .groupBy("feed", *(["received_date"] if by_received_date else []))
        .agg(
            count("amount").alias("loaded_rows"),
            count("reason").alias("rejected_rows"),
            money_sum("amount").alias("amount"),
        )
    )


def mapping_outcomes(target: Warehouse) -> DataFrame:
    """Return each delivered mapping record's outcome and the advertiser currently stored for its line item.

    The outcome is either `loaded` or the rejection reason.
    """
    mapping_df = target.read(with_record_id(MAPPING))
    loaded_df = mapping_df.filter("record_id IS NOT NULL").selectExpr(
        "record_id", "line_item_id", "'loaded' AS outcome"
    )
    rejected_df = landing.parse_payloads(
        target.read(QUARANTINE).filter(landing.is_feed_of([MAPPING]))
    )
    outcomes_df = loaded_df.union(
        rejected_df.selectExpr("record_id", "fields.line_item_id", "reason")
    )
    advertisers_df = mapping_df.selectExpr(
        "line_item_id", "advertiser AS stored_advertiser"
    )
    return lookup(outcomes_df, advertisers_df, MAPPING.key, scatter=["record_id"])


def bootstrap_warehouse(records: DataFrame, target: Warehouse, run: Run) -> RunReport:
    """Initialize a warehouse from a raw delivery: reload sources, truncate the ledger and run the hourly job once."""
    reload_sources(records, target)
    for spec in (LEDGER, FINISHED_RUNS):
        target.empty(spec)
    return hourly_run(target, target, run, audited=True)
