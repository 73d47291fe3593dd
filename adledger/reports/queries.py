"""Report entry points. Each reads from a folder of source tables without modifying it."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from adledger.defaults import (
    FIRST_OPEN_DATE,
    LAST_CLOSED_DATE,
    LAST_OPEN_DATE,
    MORNING_DEADLINE,
)
from adledger.operators import mapping, matching, spreading
from adledger.periods import DAY, date_range
from adledger.reports import (
    advertisers,
    attribution,
    audience,
    prices,
    reach,
    restatements,
    revenue,
    root_cause,
    series,
)
from adledger.sources.schemas import (
    AD_EVENTS,
    COUNTRY_SPELLINGS,
    GAM_TRANSFER,
    LEDGER,
    MAPPING,
    MAPPING_EDITS,
    PARTNER_REPORTS,
    SSP_REPORT,
)
from adledger.sources.warehouse import Warehouse, read_tables


def revenue_bridge(
    spark: SparkSession,
    folder: str,
    *,
    first: date = FIRST_OPEN_DATE,
    last: date = LAST_OPEN_DATE,
) -> DataFrame:
    """Break down daily revenue per organization into the estimate, reconciliation adjustments and daily feeds."""
    return restatements.build_revenue_bridge(
        Warehouse(spark, folder), date_range(first, last)
    )


def ledger_restatement_diff(
    spark: SparkSession,
    folder: str,
    *,
    first: date = FIRST_OPEN_DATE,
    deadline: datetime = MORNING_DEADLINE,
) -> DataFrame:
    """Return changes caused by late-arriving data for dates already published at the previous day's deadline."""
    dates = date_range(first, deadline.date() - 2 * DAY)
    return restatements.late_changes(
        Warehouse(spark, folder), dates, deadline - DAY, deadline
    )


def payer_receivables(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly receivables per paying entity, split into confirmed and estimated amounts."""
    return attribution.receivables(Warehouse(spark, folder))


def event_revenue_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute reconciled revenue to each event, for auditing ledger totals or grouping by page or session."""
    events, transfer, reports = read_tables(
        spark, folder, AD_EVENTS, GAM_TRANSFER, PARTNER_REPORTS
    )
    return attribution.attribute_to_events(
        events.drop("received_at"), transfer, reports
    )


def gam_mean_price_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute GAM revenue using the mean actual CPM per join key, so duplicate keys cannot inflate it."""
    return matching.mean_price_rollup(
        *read_tables(spark, folder, AD_EVENTS, GAM_TRANSFER)
    )


def gam_nearest_actual(spark: SparkSession, folder: str) -> DataFrame:
    """Match each GAM impression to the actual price nearest in time, with a one-hour tolerance."""
    return matching.match_nearest_actuals(
        *read_tables(spark, folder, AD_EVENTS, GAM_TRANSFER)
    )


def gam_one_to_one_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Compute GAM revenue by matching impressions to actuals one-to-one in timestamp order."""
    return matching.one_to_one_rollup(
        *read_tables(spark, folder, AD_EVENTS, GAM_TRANSFER)
    )


def partner_adunit_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate partner revenue to ad units: directly if the report names the unit, otherwise pro rata."""
    return spreading.partner_revenue_by_adunit(
        *read_tables(spark, folder, AD_EVENTS, PARTNER_REPORTS)
    )


def partner_allocation_no_remainder(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate each partner's daily total across hours so the shares sum exactly to the invoiced amount."""
    return spreading.partner_revenue_by_hour(
        *read_tables(spark, folder, AD_EVENTS, PARTNER_REPORTS)
    )


def ssp_hourly_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate daily external SSP revenue across hours in proportion to the platform's tracked traffic."""
    return spreading.ssp_revenue_by_hour(
        *read_tables(spark, folder, SSP_REPORT, AD_EVENTS)
    )


def advertiser_at_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily revenue per advertiser using the line item mapping in effect at impression time."""
    tables = read_tables(spark, folder, AD_EVENTS, MAPPING, MAPPING_EDITS)
    return mapping.revenue_by_point_in_time_advertiser(*tables)


def revenue_by_business_line(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly revenue per organization, with one column for each business line."""
    return revenue.by_business_line(*read_tables(spark, folder, LEDGER))


def revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly revenue by country and ad format, normalizing both across feeds."""
    return revenue.by_country(*read_tables(spark, folder, LEDGER, COUNTRY_SPELLINGS))


def revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate impression revenue for every combination of month, network, format and deal type, with subtotals."""
    return revenue.cube(*read_tables(spark, folder, LEDGER))


def revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return gap-filled daily revenue per organization with trailing 7-day, week-ago and month-to-date values."""
    return series.trend(*read_tables(spark, folder, LEDGER))


def revenue_anomalies(
    spark: SparkSession, folder: str, *, last_closed: date = LAST_CLOSED_DATE
) -> DataFrame:
    """Find closed dates where an organization's revenue is over twice or under half its weekday baseline."""
    return series.anomalies(*read_tables(spark, folder, LEDGER), last_closed)


def revenue_change_root_cause(
    spark: SparkSession, folder: str, *, week_end: date = LAST_CLOSED_DATE
) -> DataFrame:
    """Return the segments that explain most of the week-over-week revenue change, plus a final residual row."""
    return root_cause.explain_change(*read_tables(spark, folder, LEDGER), week_end)


def top_advertisers_per_organization(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five advertisers by revenue for each organization and month."""
    return advertisers.top_per_organization(*read_tables(spark, folder, LEDGER))


def advertiser_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure revenue concentration across advertisers, with cumulative shares and tiers."""
    return advertisers.concentration(*read_tables(spark, folder, LEDGER))


def advertiser_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention and revenue for each monthly cohort of advertiser accounts."""
    return advertisers.retention(*read_tables(spark, folder, LEDGER))


def site_page_rpm(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ad load and estimated revenue per thousand page views for each site and day."""
    return audience.page_rpm(*read_tables(spark, folder, AD_EVENTS))


def session_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return each session's entry page and revenue, using actual prices where available."""
    return audience.session_revenue(
        *read_tables(spark, folder, AD_EVENTS, GAM_TRANSFER)
    )


def video_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count sessions per organization at each ordered funnel step: page view, player embed, video ad."""
    return audience.video_funnel(*read_tables(spark, folder, AD_EVENTS))


def property_consolidation(spark: SparkSession, folder: str) -> DataFrame:
    """Group organizations that share sites, directly or transitively, into families and total their revenue."""
    return audience.property_families(*read_tables(spark, folder, AD_EVENTS))


def cpm_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact CPM percentiles per organization, network and format, for setting floor prices."""
    return prices.exact_percentiles(*read_tables(spark, folder, AD_EVENTS))


def approx_cpm_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily CPM quantiles per network and format."""
    return prices.approximate_quantiles(*read_tables(spark, folder, AD_EVENTS))


def approx_session_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct sessions per day and organization, with totals since distinct counts are not additive."""
    return reach.session_reach(*read_tables(spark, folder, AD_EVENTS))


def approx_rolling_reach(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Write daily reach summaries, then use them to estimate each advertiser's rolling 7-day session reach."""
    summaries = reach.daily_reach(*read_tables(spark, folder, AD_EVENTS, MAPPING))
    return reach.rolling_reach(
        Warehouse.for_output(spark, output).store(reach.DAILY_REACH, summaries).read()
    )


def approx_advertiser_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of shared sessions for each pair of the top 20 advertisers by impressions."""
    return reach.advertiser_overlap(*read_tables(spark, folder, AD_EVENTS, MAPPING))


def approx_heavy_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Find pages estimated to account for at least 0.1% of all impressions."""
    return reach.find_frequent_pages(*read_tables(spark, folder, AD_EVENTS))
