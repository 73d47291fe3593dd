"""Map daily feeds to the ledger schema. Rows map one-to-one, keep their values and have no hour."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from adledger.sources.frames import conform_to_schema
from adledger.sources.schemas import LEDGER, SSP_REPORT, SYNDICATION_REVENUE, TableSpec
from adledger.vocabulary import (
    EXTERNAL_SITE_TYPES,
    HOUSE_SSP,
    SSP_EXTERNAL,
    SYNDICATION,
)


def external_inventory(report: DataFrame) -> DataFrame:
    """Filter the SSP report to external sites and players, which send no events."""
    return report.filter(col("site_type").isin(*EXTERNAL_SITE_TYPES))


def ssp_rows(report: DataFrame) -> DataFrame:
    """Convert external SSP revenue to ledger rows. Owned inventory is excluded because events already cover it."""
    renamed = external_inventory(report).selectExpr(
        "report_date AS event_date",
        f"'{SSP_EXTERNAL}' AS event",
        "publisher_id AS organization_id",
        "placement_type AS media_type",
        f"'{HOUSE_SSP}' AS network",
        "country_code AS country",
        "revenue_usd AS revenue",
        "impressions AS event_count",
    )
    return conform_to_schema(renamed, LEDGER)


def syndication_rows(payments: DataFrame) -> DataFrame:
    """Convert portal payments to ledger rows.

    The portal becomes `advertiser` and the article count becomes `event_count`. Totals are not validated.
    """
    renamed = payments.selectExpr(
        "transaction_date AS event_date",
        f"'{SYNDICATION}' AS event",
        "content_property AS organization_id",
        "partner_name AS advertiser",
        "total_revenue AS revenue",
        "article_count AS event_count",
    )
    return conform_to_schema(renamed, LEDGER)


@dataclass(frozen=True)
class DailyFeed:
    """A daily feed that is the sole source of ledger rows with its `event` type."""

    step: str
    source: TableSpec
    event: str
    ledger_rows: Callable[[DataFrame], DataFrame]


DAILY_FEEDS = (
    DailyFeed("ssp", SSP_REPORT, SSP_EXTERNAL, ssp_rows),
    DailyFeed("syndication", SYNDICATION_REVENUE, SYNDICATION, syndication_rows),
)
