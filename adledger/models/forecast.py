"""Forecast daily revenue per organization from its recent history.

The forecast multiplies a day-of-week seasonal profile by a recent level with a damped trend. All three use
medians, making them robust to spikes and outages. The number of rows needed per organization is bounded.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull

from adledger.functions.money import MONEY
from adledger.functions.times import date_literal
from adledger.periods import DAY
from adledger.reports.series import daily_revenue, fill_gaps

HISTORY_DAYS = 56
LEVEL_DAYS = 21
TREND_DAMPING = 0.5
# Only organizations with rows in the last ACTIVE_DAYS are forecast. After INACTIVE_DAYS without rows, the forecast is 0.
ACTIVE_DAYS = 28
INACTIVE_DAYS = 7


def _tracked_daily_revenue(
    ledger: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    in_range = col("event_date").between(
        date_literal(start_date), date_literal(end_date)
    )
    return daily_revenue(ledger.filter(in_range & isnotnull("rounded_hour")))


def forecast(
    ledger: DataFrame,
    last_known: date,
    horizon_days: int = 14,
    history_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Return daily `forecast_revenue` per active organization for the `horizon_days` after `last_known`.

    The model is fitted on the `history_days` ending at `last_known`. A longer history gives a more stable
    day-of-week profile, while a shorter one adapts to changes faster.
    """
    if history_days < ACTIVE_DAYS:
        raise ValueError(f"the history must cover at least {ACTIVE_DAYS} days")
    observed_revenue = _tracked_daily_revenue(
        ledger, last_known - (history_days - 1) * DAY, last_known
    )
    history = (
        fill_gaps(observed_revenue, through=last_known)
        .selectExpr(
            "organization_id",
            "observed",
            "double(revenue) AS revenue",
            f"datediff(DATE '{last_known}', event_date) AS age",
        )
        .selectExpr(
            "*", "median(revenue) OVER (PARTITION BY organization_id, age % 7) AS usual"
        )
        .selectExpr("*", "if(usual > 0, revenue / usual, NULL) AS relative")
    )
    model_params = history.groupBy("organization_id").agg(
        expr("min(age) FILTER (WHERE observed) AS silent_for"),
        expr("map_from_entries(collect_set(struct(age % 7, usual))) AS profile"),
        expr("median(revenue) AS any_weekday"),
        expr(
            f"coalesce(median(relative) FILTER (WHERE age < {LEVEL_DAYS}), 1) AS level"
        ),
        expr(f"median(relative) FILTER (WHERE age >= {LEVEL_DAYS}) AS earlier_level"),
    )
    slope = f"{TREND_DAMPING} * coalesce(level - earlier_level, 0) / {history_days / 2}"
    projected_level = f"greatest(level + {slope} * (ahead + {LEVEL_DAYS // 2}), 0)"
    expected_revenue = f"greatest(coalesce(profile[pmod(-ahead, 7)], any_weekday), 0) * {projected_level}"
    return (
        model_params.filter(f"silent_for < {ACTIVE_DAYS}")
        .selectExpr("*", f"explode(sequence(1, {horizon_days})) AS ahead")
        .selectExpr(
            "organization_id",
            f"date_add(DATE '{last_known}', ahead) AS event_date",
            f"if(silent_for < {INACTIVE_DAYS}, {expected_revenue}, 0) AS forecast_revenue",
        )
    )


def backtest(
    ledger: DataFrame,
    last_known: date,
    horizon_days: int = 14,
    history_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Join the forecast to the held-out `actual_revenue` for the same dates."""
    join_keys = ["organization_id", "event_date"]
    actuals = _tracked_daily_revenue(
        ledger, last_known + DAY, last_known + horizon_days * DAY
    )
    return (
        forecast(ledger, last_known, horizon_days, history_days)
        .join(actuals, join_keys, "left")
        .selectExpr(
            *join_keys,
            f"CAST(coalesce(revenue, 0) AS {MONEY}) AS actual_revenue",
            "forecast_revenue",
        )
    )
