"""Streaming queries that process all available files in a source directory and return the stored result.

The source directory is never modified. Tables and checkpoints are written to `output`, which defaults to a new
directory under `spark.checkpoint.dir`. Rerunning with the same `output` processes only newly added files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from adledger.defaults import FIRST_OPEN_DATE
from adledger.functions.events import event_date, event_hour, is_gam
from adledger.functions.money import revenue_at
from adledger.operators.rollup import hourly_rollup
from adledger.plans.ingest import load_summary
from adledger.sources.schemas import AD_EVENTS, BATCH_ID, FACT_TABLES, LEDGER, MAPPING
from adledger.sources.warehouse import Warehouse, read_tables
from adledger.streaming import ingest, matches, monitor, restatement, rollup, visits
from adledger.streaming.ledger import keep_ledger_reconciled
from adledger.streaming.runner import AVAILABLE_NOW, Pace

Stream = Callable[[Warehouse, Warehouse, Pace], StreamingQuery]


def _run_to_completion(
    start_stream: Stream,
    sources: Warehouse,
    output: str | None,
    pace: Pace,
    ledger_df: DataFrame | None = None,
) -> Warehouse:
    """Run a stream until it terminates, first seeding the ledger from `ledger_df` if the output has none."""
    target = Warehouse.for_output(sources.spark, output)
    if ledger_df is not None and not target.table(LEDGER).exists():
        target.open(LEDGER).load(ledger_df, sealed_before=FIRST_OPEN_DATE)
    start_stream(sources, target, pace).awaitTermination()
    return target


def stream_hourly_rollup(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Build the hourly ledger of estimated revenue by merging in each micro-batch of events."""
    return _run_to_completion(
        rollup.roll_up_events, Warehouse(spark, folder), output, pace
    ).read(LEDGER)


def stream_late_events(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Build the ledger from events received within the two-hour refresh window. Late events go to a side table."""
    return _run_to_completion(
        rollup.roll_up_open_hours, Warehouse(spark, folder), output, pace
    ).read(LEDGER)


def stream_late_actuals(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Build the ledger of GAM estimates and reprice it as data transfer rows arrive."""
    events_df, mapping_df = read_tables(spark, folder, AD_EVENTS, MAPPING)
    ledger_df = hourly_rollup(events_df.filter(is_gam()), mapping_df)
    return _run_to_completion(
        restatement.restate_gam_revenue,
        Warehouse(spark, folder),
        output,
        pace,
        ledger_df,
    ).read(LEDGER)


def stream_partner_reports(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Build the ledger of estimates and reallocate partner revenue whenever a report arrives."""
    sources = Warehouse(spark, folder)
    ledger_df = hourly_rollup(*read_tables(spark, folder, AD_EVENTS, MAPPING))
    return _run_to_completion(
        restatement.restate_partner_revenue, sources, output, pace, ledger_df
    ).read(LEDGER)


def stream_daily_feeds(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Return the stored ledger with each date's SSP and syndication rows replaced as their files arrive."""
    sources = Warehouse(spark, folder)
    return _run_to_completion(
        restatement.load_daily_feeds, sources, output, pace, sources.read(LEDGER)
    ).read(LEDGER)


def stream_reconciled_ledger(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a single reconciled ledger as events and all four external feeds arrive in any order."""
    return _run_to_completion(
        keep_ledger_reconciled, Warehouse(spark, folder), output, pace
    ).read(LEDGER)


def stream_source_ingest(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Validate raw records on arrival and return loaded and rejected row counts per feed and received date."""
    target = _run_to_completion(
        ingest.ingest_records, Warehouse(spark, folder), output, pace
    )
    return load_summary(target, FACT_TABLES, by_received_date=True)


def stream_event_dedup(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate the event feed and return hourly totals per organization and event type."""
    target = _run_to_completion(
        ingest.drop_resent_events, Warehouse(spark, folder), output, pace
    )
    hourly_groups = target.read(ingest.CLEAN_EVENTS).groupBy(
        event_date(), event_hour(), "organization_id", "event"
    )
    return hourly_groups.agg(
        count("*").alias("event_count"), revenue_at("cpm").alias("revenue")
    )


def stream_gam_match(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Join the GAM impression and actual price streams on the match key, returning all pairs within ten minutes."""
    target = _run_to_completion(
        matches.match_actuals, Warehouse(spark, folder), output, pace
    )
    return target.read(matches.MATCHES).drop(BATCH_ID)


def stream_visit_revenue(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Split sessions into visits at inactivity gaps of over 30 minutes and return the revenue per visit."""
    return _run_to_completion(
        visits.track_visits, Warehouse(spark, folder), output, pace
    ).read(visits.VISITS)


def stream_revenue_monitor(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Return impressions and revenue per network in one-hour windows sliding every 15 minutes."""
    target = _run_to_completion(
        monitor.monitor_networks, Warehouse(spark, folder), output, pace
    )
    return target.read(monitor.NETWORK_WINDOWS)
