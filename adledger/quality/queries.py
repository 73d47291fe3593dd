"""Data quality queries over a folder of tables. Each reads full tables and leaves the folder unchanged."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adledger.defaults import FIRST_OPEN_DATE, LAST_OPEN_DATE, RUN_DATE
from adledger.periods import date_range
from adledger.plans.rebuild import build_as_of_run
from adledger.quality import (
    constraints,
    events,
    feeds,
    gam,
    ledger,
    names,
    partners,
    ssp,
)
from adledger.sources.schemas import (
    AD_EVENTS,
    COUNTRY_SPELLINGS,
    FACT_TABLES,
    GAM_TRANSFER,
    LANDING_RECORDS,
    LEDGER,
    MAPPING,
    PARTNER_REPORTS,
    SOURCE_TABLES,
    SSP_REPORT,
    SYNDICATION_REVENUE,
    TableSpec,
)
from adledger.sources.warehouse import Warehouse, read_tables


def _read_feeds(spark: SparkSession, folder: str, *specs: TableSpec) -> feeds.Feeds:
    return dict(zip(specs, read_tables(spark, folder, *specs)))


def gam_estimate_error(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the error of real-time price estimates against the ad server's actual prices."""
    return gam.estimate_error(*read_tables(spark, folder, AD_EVENTS, GAM_TRANSFER))


def gam_match_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many GAM events match an actual price and how much revenue is still estimated."""
    return gam.match_coverage(*read_tables(spark, folder, AD_EVENTS, GAM_TRANSFER))


def gam_repeated_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate (session, line item) keys in the GAM transfer and report their revenue impact."""
    return gam.find_duplicate_keys(*read_tables(spark, folder, GAM_TRANSFER, AD_EVENTS))


def gam_orphan_actuals(spark: SparkSession, folder: str) -> DataFrame:
    """Report ad server revenue for impressions with no matching GAM event."""
    return gam.find_unmatched_actuals(
        *read_tables(spark, folder, GAM_TRANSFER, AD_EVENTS)
    )


def partner_discrepancy(spark: SparkSession, folder: str) -> DataFrame:
    """Compare tracked impressions and estimated revenue with each partner's report, and flag days to dispute."""
    return partners.discrepancies(
        *read_tables(spark, folder, AD_EVENTS, PARTNER_REPORTS)
    )


def partner_unallocated_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Find reported partner revenue that is not allocated to any ledger row."""
    return partners.unallocated_revenue(
        *read_tables(spark, folder, AD_EVENTS, PARTNER_REPORTS)
    )


def partner_allocation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the allocation of each partner total: ledger rows, impressions, effective CPM and rounding loss."""
    return partners.allocation_audit(
        *read_tables(spark, folder, AD_EVENTS, MAPPING, PARTNER_REPORTS)
    )


def mixed_payer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find ledger rows with multiple payers and count their misattributed impressions."""
    return partners.mixed_payers(*read_tables(spark, folder, AD_EVENTS))


def ssp_own_inventory_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare SSP report totals for owned sites and players with event totals."""
    return ssp.own_inventory_differences(
        *read_tables(spark, folder, SSP_REPORT, AD_EVENTS, COUNTRY_SPELLINGS)
    )


def ssp_double_count_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find external SSP revenue that may be double-counted because the publisher also sent SSP events."""
    return ssp.double_counted_revenue(
        *read_tables(spark, folder, SSP_REPORT, AD_EVENTS)
    )


def syndication_total_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find syndication payments whose total does not equal the flat fee plus the revenue share."""
    return feeds.find_syndication_mismatches(
        *read_tables(spark, folder, SYNDICATION_REVENUE)
    )


def repeated_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate rows and the resulting overstated amount per date for all five feeds."""
    return feeds.summarize_duplicates(_read_feeds(spark, folder, *FACT_TABLES))


def feed_arrival_deadlines(spark: SparkSession, folder: str) -> DataFrame:
    """Check the four external feeds against their arrival SLAs."""
    return feeds.summarize_late_arrivals(
        _read_feeds(spark, folder, *feeds.EXTERNAL_FEEDS)
    )


def feed_lookback_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Report the feed revenue that each candidate lookback window would miss, to help tune the lookback."""
    return feeds.lookback_loss(_read_feeds(spark, folder, *feeds.EXTERNAL_FEEDS))


def feed_name_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Find partner and property names in the feeds that match no event, and suggest corrections."""
    return names.find_unmatched_names(
        _read_feeds(spark, folder, *names.FEED_TO_EVENT_COLUMNS),
        *read_tables(spark, folder, AD_EVENTS),
    )


def source_constraint_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count violations of each required-column and key constraint in the source tables and the ledger."""
    return constraints.constraint_results(
        _read_feeds(spark, folder, *SOURCE_TABLES, LEDGER)
    )


def missing_report_days(spark: SparkSession, folder: str) -> DataFrame:
    """Find date gaps in the reports of each previously active partner, publisher or portal."""
    return feeds.missing_days(_read_feeds(spark, folder, *feeds.SENDER_AND_PROPERTY))


def payload_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Detect schema drift by comparing the fields in raw records with the declared schemas."""
    return constraints.schema_drift(*read_tables(spark, folder, LANDING_RECORDS))


def event_quality_gate(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Check each rule's daily failure rate against the threshold, and store the failing events."""
    return events.run_quality_gate(
        Warehouse(spark, folder), Warehouse.for_output(spark, output)
    )


def event_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every string column of the events per date, to help detect broken tracking tags."""
    return events.column_profile(*read_tables(spark, folder, AD_EVENTS))


def late_event_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Report the late-arriving events and revenue that each candidate refresh window would miss."""
    return events.late_event_loss(*read_tables(spark, folder, AD_EVENTS))


def unmapped_line_items(spark: SparkSession, folder: str) -> DataFrame:
    """List line items with no mapped advertiser, ranked by revenue for ad operations."""
    return events.unmapped_line_items(*read_tables(spark, folder, AD_EVENTS, MAPPING))


def ledger_repeated_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate hourly grain keys in the ledger, where an update by key would match multiple rows."""
    return ledger.find_duplicate_grains(*read_tables(spark, folder, LEDGER))


def ledger_source_tie_out(
    spark: SparkSession,
    folder: str,
    *,
    first: date = FIRST_OPEN_DATE,
    last: date = LAST_OPEN_DATE,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Compare stored ledger totals with a rebuild from the current sources to find dates that need a backfill.

    `run_date` is the date of the latest run. It alone determines which transfer dates a date's GAM events can match.
    """
    warehouse = Warehouse(spark, folder)
    dates = date_range(first, last)
    return ledger.compare_totals(
        warehouse.read(LEDGER, dates), build_as_of_run(warehouse, dates, run_date)
    )
