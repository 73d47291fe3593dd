"""Daily revenue time series per organization.

The ledger is aggregated by date first, so each window partition has at most one row per calendar day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_sub,
    explode,
    expr,
    isnotnull,
    lag,
    lead,
    sequence,
    sort_array,
    trunc,
    when,
)

from adledger.functions.money import MONEY, money_sum, ratio
from adledger.functions.times import date_literal

# Lags in days for the same-weekday baseline, and the factor beyond which a deviation is an anomaly.
BASELINE_LAGS = (7, 14, 21, 28)
ANOMALY_FACTOR = 2


def _organization_date_window() -> WindowSpec:
    return Window.partitionBy("organization_id").orderBy("event_date")


def daily_revenue(ledger_df: DataFrame) -> DataFrame:
    """Sum revenue by organization and date. Dates with no rows are omitted."""
    return ledger_df.groupBy("organization_id", "event_date").agg(
        money_sum("revenue").alias("revenue")
    )


def fill_gaps(daily_df: DataFrame, through: date | None = None) -> DataFrame:
    """Fill in missing dates from each organization's first date to its last, or to `through` if given.

    Added rows have zero revenue and `observed` set to false.
    """
    end_date = col("event_date") if through is None else date_literal(through)
    fill_until = coalesce(
        date_sub(lead("event_date").over(_organization_date_window()), 1), end_date
    )
    exploded_df = daily_df.withColumn("until", fill_until).withColumn(
        "day", explode(sequence("event_date", "until"))
    )
    return exploded_df.selectExpr(
        "organization_id",
        "day AS event_date",
        "if(day = event_date, revenue, 0) AS revenue",
        "day = event_date AS observed",
    )


def trend(ledger_df: DataFrame) -> DataFrame:
    """Return gap-filled daily revenue with trailing 7-day, month-to-date and week-over-week metrics."""
    trailing_window = _organization_date_window().rowsBetween(-6, 0)
    month_window = Window.partitionBy(
        "organization_id", trunc("event_date", "month")
    ).orderBy("event_date")
    return (
        fill_gaps(daily_revenue(ledger_df))
        .withColumns(
            {
                "trailing_7_days": F.sum("revenue").over(trailing_window).cast(MONEY),
                "month_to_date": F.sum("revenue").over(month_window).cast(MONEY),
                "week_ago_revenue": lag("revenue", 7).over(_organization_date_window()),
            }
        )
        .withColumn("week_ratio", ratio("revenue", "week_ago_revenue"))
        .drop("observed")
    )


def anomalies(
    ledger_df: DataFrame, last_closed_date: date, factor: int = ANOMALY_FACTOR
) -> DataFrame:
    """Find closed days whose tracked revenue spikes or drops against the same-weekday median of the prior four weeks."""
    closed_df = ledger_df.filter(
        isnotnull("rounded_hour")
        & (col("event_date") <= date_literal(last_closed_date))
    )
    lagged_revenues = array(
        *(
            lag("revenue", days).over(_organization_date_window())
            for days in BASELINE_LAGS
        )
    )
    # Compare against twice the median to avoid decimal division.
    is_spike = expr(f"2 * revenue > {factor} * middle_two")
    is_drop = expr(f"{2 * factor} * revenue < middle_two")
    return (
        fill_gaps(daily_revenue(closed_df))
        .withColumn("earlier", sort_array(lagged_revenues))
        .withColumn("middle_two", expr("earlier[1] + earlier[2]"))
        .withColumn("direction", when(is_spike, "spike").when(is_drop, "drop"))
        .filter("earlier[0] IS NOT NULL AND middle_two > 0 AND direction IS NOT NULL")
        .selectExpr(
            "organization_id",
            "event_date",
            "revenue",
            "double(middle_two) / 2 AS baseline",
            "direction",
        )
    )
