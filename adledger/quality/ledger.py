"""Data quality checks on the stored ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from adledger.functions.events import is_gam, is_partner_impression
from adledger.functions.money import MONEY, money_sum, sum_where
from adledger.operators.feeds import DAILY_FEEDS
from adledger.operators.rollup import normalize_grain, sum_by_grain
from adledger.sources.frames import union_all
from adledger.sources.schemas import GRAIN, MEASURES


def find_duplicate_grains(ledger: DataFrame) -> DataFrame:
    """Return duplicate hourly grain keys. Reconciliation assigns the key's full revenue to every duplicate row.

    `spellings` is greater than 1 when the rows differ by empty string versus null.
    """
    raw_groups = sum_by_grain(
        ledger.filter("rounded_hour IS NOT NULL"), rows=count("*")
    )
    normalized_groups = sum_by_grain(
        normalize_grain(raw_groups), ledger_rows=F.sum("rows"), spellings=count("*")
    )
    return normalized_groups.filter("ledger_rows > 1").select(
        *GRAIN, "ledger_rows", "spellings", *MEASURES
    )


def _final_revenue_step() -> Column:
    """Return the pipeline step that determines a ledger row's final revenue."""
    step = (
        when(is_gam(), "gam")
        .when(is_partner_impression(), "partner")
        .otherwise("events")
    )
    for feed in DAILY_FEEDS:
        step = when(col("event") == feed.event, feed.step).otherwise(step)
    return step.alias("step")


def compare_totals(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Compare stored and rebuilt ledger totals per date and step. Dates that differ need a backfill."""

    def select_measures(ledger: DataFrame, prefix: str) -> DataFrame:
        measures = (col(name).alias(f"{prefix}_{name}") for name in MEASURES)
        return ledger.select("event_date", _final_revenue_step(), *measures)

    prefixes = ("stored", "rebuilt")
    return (
        union_all(map(select_measures, (stored, rebuilt), prefixes))
        .groupBy("event_date", "step")
        .agg(
            *(
                sum_where(f"{prefix}_event_count").alias(f"{prefix}_count")
                for prefix in prefixes
            ),
            *(
                money_sum(f"{prefix}_revenue").alias(f"{prefix}_revenue")
                for prefix in prefixes
            ),
        )
        .withColumn(
            "missing_revenue", expr("rebuilt_revenue - stored_revenue").cast(MONEY)
        )
        .withColumn(
            "ties_out", expr("missing_revenue = 0 AND stored_count = rebuilt_count")
        )
    )
