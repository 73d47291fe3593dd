"""Dry runs of the batch jobs on a snapshot. Each takes a folder of source tables and returns a DataFrame.

The snapshot is never modified. A job that updates a table first writes the initial state to `output` (by
default a new folder under `spark.checkpoint.dir`), runs against that copy, and returns the stored result.
To modify a live warehouse, call the job directly or use the CLI.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date, datetime
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from adledger.defaults import (
    FIRST_CLOSED_DATE,
    FIRST_OPEN_DATE,
    LAST_CLOSED_DATE,
    LAST_OPEN_DATE,
    MORNING_DEADLINE,
    RUN_DATE,
    RUN_HOUR,
)
from adledger.functions.events import event_date, is_late
from adledger.functions.money import money_sum, revenue_at, sum_where
from adledger.operators.feeds import external_inventory
from adledger.operators.rollup import hourly_rollup, with_event_group
from adledger.periods import DAY, HOUR, get_lookback_dates, start_of_day
from adledger.plans import aliases, corrections, export, housekeeping, ingest, rebuild
from adledger.plans.corrections import Delete, Sql, Update
from adledger.sources import landing, statements
from adledger.sources.frames import create_local_df, union_all
from adledger.sources.results import TableExistsError, write_result
from adledger.sources.schemas import (
    AD_EVENTS,
    LANDING_RECORDS,
    LEDGER,
    MAPPING,
    MAPPING_EDITS,
    SOURCE_TABLES,
    SSP_REPORT,
    SYNDICATION_REVENUE,
    TableSpec,
)
from adledger.sources.scratch import materialize
from adledger.sources.warehouse import Warehouse, read_tables

SAVED_SQL = Path(__file__).parent / "saved"

# Default arguments for the dry runs.
CORRECTIONS = (
    Delete(
        "event_date BETWEEN DATE '2023-11-01' AND DATE '2023-11-30' AND network = 'ServerBid'"
    ),
    Update("domain = 'https:'", {"domain": None}),
)
SUMMARY_PERIODS = (
    ("closed", FIRST_CLOSED_DATE, LAST_CLOSED_DATE),
    ("open", FIRST_OPEN_DATE, LAST_OPEN_DATE),
)


def _build_estimated_ledger(sources: Warehouse) -> DataFrame:
    """Build the unreconciled ledger from all events."""
    return hourly_rollup(sources.read(AD_EVENTS), sources.read(MAPPING))


def _seed_table(
    spec: TableSpec, rows: DataFrame, output: str | None, run_date: date = RUN_DATE
) -> Warehouse:
    """Seed the table with `rows` and return the output warehouse. Dates before the lookback window are sealed."""
    target = Warehouse.for_output(rows.sparkSession, output)
    target.open(spec).load(rows, sealed_before=get_lookback_dates(run_date)[0])
    return target


def _copy_table(
    spark: SparkSession, folder: str, spec: TableSpec, output: str | None
) -> Warehouse:
    return _seed_table(spec, Warehouse(spark, folder).read(spec), output)


def events_hourly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate all events to the ledger's hourly grain, with advertiser, domain and estimated revenue."""
    return _build_estimated_ledger(Warehouse(spark, folder))


def ledger_build(
    spark: SparkSession, folder: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the reconciled ledger for a run date's lookback window from the source tables, without writing it."""
    return rebuild.build_dates(
        Warehouse(spark, folder), get_lookback_dates(run_date)
    ).select(LEDGER.columns)


def partner_alias_reconciliation(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Resolve aliases, allocate all partner reports to the estimated ledger, and return it with recovered revenue."""
    sources = Warehouse(spark, folder)
    target = _seed_table(LEDGER, _build_estimated_ledger(sources), output)
    aliases.reconcile_with_aliases(sources, target)
    return aliases.with_recovered_revenue(sources, target)


def ledger_backfill(
    spark: SparkSession,
    folder: str,
    *,
    first: date = FIRST_OPEN_DATE,
    last: date = LAST_OPEN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Rebuild and reconcile a date range, and return the updated ledger."""
    target = _copy_table(spark, folder, LEDGER, output)
    rebuild.backfill(Warehouse(spark, folder), target, first, last)
    return target.read(LEDGER)


def ledger_morning_close(
    spark: SparkSession,
    folder: str,
    *,
    deadline: datetime = MORNING_DEADLINE,
    output: str | None = None,
) -> DataFrame:
    """Return the previous day's ledger as of the deadline, with each row marked as actual, partial or estimate."""
    return rebuild.close_day(
        Warehouse(spark, folder), Warehouse.for_output(spark, output), deadline
    )


def source_tables_load(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Reload the six source tables from landing records and return loaded and rejected row counts per feed."""
    target = Warehouse.for_output(spark, output)
    ingest.reload_sources(Warehouse(spark, folder).read(LANDING_RECORDS), target)
    return ingest.load_summary(target, SOURCE_TABLES)


def event_ingest(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Append the event feed's valid landing records to the typed events table and return the table."""
    target = Warehouse.for_output(spark, output)
    records = (
        Warehouse(spark, folder)
        .read(LANDING_RECORDS)
        .filter(landing.is_feed_of([AD_EVENTS]))
    )
    ingest.append_records(records, target, [AD_EVENTS])
    return target.read(ingest.with_record_id(AD_EVENTS)).select(
        "record_id", *AD_EVENTS.columns
    )


def ingest_quarantine(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Return the landing records that violate a schema or the mapping's unique key, with the rejection reason."""
    records = Warehouse(spark, folder).read(LANDING_RECORDS)
    return (
        ingest.quarantine_records(records, Warehouse.for_output(spark, output))
        .read()
        .drop("received_at")
    )


def ledger_row_corrections(
    spark: SparkSession,
    folder: str,
    *,
    changes: Sequence[Delete | Update] = CORRECTIONS,
    output: str | None = None,
) -> DataFrame:
    """Apply manual corrections (conditional deletes and updates) and return the updated ledger."""
    target = _copy_table(spark, folder, LEDGER, output)
    corrections.apply_corrections(target, changes)
    return target.read(LEDGER)


def late_event_merge(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Merge late-arriving events into a ledger of on-time events and return each row with its merge action."""
    events, mapping = read_tables(spark, folder, AD_EVENTS, MAPPING)
    target = _seed_table(
        LEDGER, hourly_rollup(events.filter(~is_late()), mapping), output
    )
    late_rollup = materialize(hourly_rollup(events.filter(is_late()), mapping))
    corrections.merge_rollup(target, late_rollup, batch="late-events")

    late_counts = late_rollup.withColumnRenamed("event_count", "late_events")
    action_sql = "CASE late_events WHEN 0 THEN 'unchanged' WHEN event_count THEN 'inserted' ELSE 'updated' END"
    merged = with_event_group(target.read(LEDGER), late_counts, "late_events")
    return merged.fillna(0, "late_events").withColumn("merge_action", expr(action_sql))


def ledger_advertiser_restatement(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Apply advertiser renames and removals to all dates and return the restated ledger."""
    target = _copy_table(spark, folder, LEDGER, output)
    corrections.restate_advertisers(
        target, Warehouse(spark, folder).read(MAPPING_EDITS)
    )
    return target.read(LEDGER)


def ledger_daily_compaction(
    spark: SparkSession,
    folder: str,
    *,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Compact hourly rows older than the event retention period into daily totals and return the ledger."""
    target = _copy_table(spark, folder, LEDGER, output)
    housekeeping.compact_ledger(target, run_date)
    return target.read(LEDGER)


def event_retention_purge(
    spark: SparkSession,
    folder: str,
    *,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Purge events past the retention period and summarize removed and retained events per date."""
    target = _copy_table(spark, folder, AD_EVENTS, output)
    purged_by_date = housekeeping.purge_events(target, run_date)
    removed_counts = create_local_df(
        spark, purged_by_date.items(), "event_date date, rows_removed bigint"
    )
    return (
        union_all([removed_counts, target.read(AD_EVENTS).select(event_date(), "cpm")])
        .groupBy("event_date")
        .agg(
            sum_where("rows_removed").alias("rows_removed"),
            count("cpm").alias("rows_kept"),
            revenue_at("cpm").alias("revenue_kept"),
        )
    )


def event_deduplication(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Deduplicate events, keeping the earliest arrival of each and the number of times it was sent."""
    events = Warehouse(spark, folder).read(AD_EVENTS)
    return housekeeping.store_distinct_events(
        events, Warehouse.for_output(spark, output)
    ).read()


def mapping_upsert(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Apply inserts, renames and removals from ad operations and return the updated line item mapping."""
    target = _copy_table(spark, folder, MAPPING, output)
    return housekeeping.upsert_mapping(
        target, Warehouse(spark, folder).read(MAPPING_EDITS)
    )


def mapping_append(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Append incoming line items to the updated mapping and return each as loaded or with its quarantine reason."""
    sources = Warehouse(spark, folder)
    target = _copy_table(spark, folder, MAPPING, output)
    housekeeping.upsert_mapping(target, sources.read(MAPPING_EDITS))
    ingest.append_records(
        sources.read(LANDING_RECORDS).filter(landing.is_feed_of([MAPPING])),
        target,
        [MAPPING],
    )
    return ingest.mapping_outcomes(target)


def mapping_history(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Return each line item's advertiser history with validity periods."""
    mapping, edits = read_tables(spark, folder, MAPPING, MAPPING_EDITS)
    return housekeeping.store_mapping_history(
        mapping, edits, Warehouse.for_output(spark, output)
    ).read()


def publisher_statement_export(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Export monthly statements per organization and advertiser to CSV and read them back."""
    return export.export_statements(
        Warehouse(spark, folder).read(LEDGER), Warehouse.for_output(spark, output)
    )


def ledger_bound_query(
    spark: SparkSession,
    folder: str,
    *,
    from_date: date = date(2023, 10, 1),
    to_date: date = date(2023, 12, 31),
    skip_advertiser: str = 'The "Ombrel" Feed',
) -> DataFrame:
    """Run the saved parameterized query for totals per advertiser and deal type."""
    Warehouse(spark, folder).register_views([LEDGER])
    params = {
        "from_date": from_date,
        "to_date": to_date,
        "skip_advertiser": skip_advertiser,
    }
    return statements.query_file(spark, SAVED_SQL / "advertiser_totals.sql", params)


def ledger_bound_statements(
    spark: SparkSession,
    folder: str,
    *,
    periods: Sequence[tuple[str, date, date]] = SUMMARY_PERIODS,
    output: str | None = None,
) -> DataFrame:
    """Run the saved CREATE and INSERT statements for each labelled period and return the monthly summary table."""
    Warehouse(spark, folder).register_views([LEDGER])
    table_name = f"monthly_summary_{uuid4().hex}"
    location = Warehouse.for_output(spark, output).uri("monthly_summary.parquet")
    try:
        for label, from_date, to_date in periods:
            params = {"summary_table": table_name, "summary_location": location}
            params |= {"batch_label": label, "from_date": from_date, "to_date": to_date}
            for sql_file in (
                "create_monthly_summary.sql",
                "insert_monthly_summary.sql",
            ):
                statements.execute_file(
                    spark, SAVED_SQL / sql_file, params, table=table_name
                )
        return spark.read.schema(spark.table(table_name).schema).parquet(location)
    finally:
        # The table is external, so dropping it removes the catalog entry but keeps the data files.
        statements.query(
            spark, "DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": table_name}
        )


def ledger_bound_writes(
    spark: SparkSession,
    folder: str,
    *,
    portal: str = "Lumbrix, Daily",
    new_name: str = 'Lumbrix\'s; --:portal "2"',
    from_date: date = FIRST_OPEN_DATE,
    to_date: date = LAST_OPEN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Rename a portal and reload its payments with a parameterized update, delete and insert; return the ledger."""
    target = _copy_table(spark, folder, LEDGER, output)
    params = {
        "portal": portal,
        "new_name": new_name,
        "from_date": from_date,
        "to_date": to_date,
    }
    rename_portal = Update(
        "event = 'syndication' AND advertiser = :portal",
        {"advertiser": Sql(":new_name")},
        params,
    )
    stale_filter = "event = 'syndication' AND advertiser = :new_name AND event_date BETWEEN :from_date AND :to_date"
    for correction in (rename_portal, Delete(stale_filter, params)):
        corrections.apply_corrections(target, [correction])
    Warehouse(spark, folder).register_views([SYNDICATION_REVENUE])
    statements.execute_file(
        spark,
        SAVED_SQL / "insert_portal_payments.sql",
        params,
        table=target.open(LEDGER),
    )
    return target.read(LEDGER)


def table_write_modes(
    spark: SparkSession,
    folder: str,
    *,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Return an SSP report extract's row count and revenue after each of five writes covering all three modes."""
    report = Warehouse(spark, folder).read(SSP_REPORT)
    target = Warehouse.for_output(spark, output)
    before_lookback = expr(f"report_date < DATE '{get_lookback_dates(run_date)[0]}'")
    writes = [
        ("fail", report.filter(before_lookback)),
        ("append", report.filter(~before_lookback)),
        ("fail", report),
        ("replace", external_inventory(report)),
        ("append", external_inventory(report)),
    ]
    extract_spec = SSP_REPORT.extended("ssp_extract")
    results = []
    for write_no, (mode, rows) in enumerate(writes, start=1):
        rejected = False
        try:
            write_result(target, extract_spec.name, rows, mode)
        except TableExistsError:
            rejected = True
        totals = (
            target.read(extract_spec).agg(count("*"), money_sum("revenue_usd")).first()
        )
        results.append((write_no, mode, rejected, *totals))
    schema = "write_no int, write_mode string, refused boolean, table_rows bigint, table_revenue decimal(28,9)"
    return create_local_df(spark, results, schema)
