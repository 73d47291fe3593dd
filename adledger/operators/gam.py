"""Look up actual prices in the ad server's impression-level data transfer.

Events join to transfer rows on the lowercased session ID and the exact line item. The transfer is
aggregated to one row per join key first, so duplicate keys on both sides cannot cause join fan-out.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    struct,
    to_date,
)

from adledger.functions.events import is_gam, session_key
from adledger.functions.money import PRICE_SUM, mean_price, revenue_at
from adledger.operators.joins import lookup
from adledger.operators.rollup import hourly_rollup, strip_url_paths
from adledger.periods import LOOKBACK_DAYS

MATCH_KEY = ("session_key", "line_item")
EVENT_MATCH_KEY = {"session_key": "lower(sessionid)", "line_item": "line_item"}

# How to aggregate prices when an event matches multiple transfer rows.
Pricing = Literal["sum", "mean"]


@dataclass(frozen=True)
class MatchWindow:
    """Restricts matches to transfer rows in the lookback window of the last run that covers the event's date.

    Once that run has completed, the window spans the event date and the following `days` days. Runs after
    `last_run` have not happened yet, so later events use the lookback window of the run on their own date.
    """

    last_run: date = date.max
    days: int = LOOKBACK_DAYS

    def holds(self, transfer_date: str, event_date: str) -> str:
        """Return a SQL predicate that checks whether `transfer_date` is in the match window for `event_date`."""
        run_date = f"greatest({event_date}, least(date_add({event_date}, {self.days}), DATE '{self.last_run}'))"
        return f"datediff({run_date}, {transfer_date}) BETWEEN 0 AND {self.days}"


def keyed_transfer(transfer: DataFrame) -> DataFrame:
    """Filter to transfer rows that can match an event and add the `MATCH_KEY` columns."""
    matchable = transfer.filter("line_item_id IS NOT NULL")
    return matchable.select(
        "*", session_key("session_id"), expr("line_item_id AS line_item")
    )


def _aggregate_transfer(transfer: DataFrame, *extra_keys: Column) -> DataFrame:
    grouped = keyed_transfer(transfer).groupBy(*MATCH_KEY, *extra_keys)
    return grouped.agg(
        F.sum("cpm_usd").alias("total_cpm"), count("*").alias("transfer_rows")
    )


def _actual_cpm(pricing: Pricing) -> Column:
    prices = {"sum": col("total_cpm"), "mean": mean_price("total_cpm", "transfer_rows")}
    if pricing not in prices:
        raise ValueError(f"pricing must be 'sum' or 'mean', not {pricing!r}")
    return prices[pricing].alias("actual_cpm")


def price_gam_events(
    events: DataFrame,
    transfer: DataFrame,
    pricing: Pricing,
    window: MatchWindow | None = None,
) -> DataFrame:
    """Return one row per GAM event with its `actual_cpm`, null if unmatched. Without a `window`, any date can match."""
    impressions = events.filter(is_gam())
    price = _actual_cpm(pricing)
    if window is None:
        return lookup(
            impressions,
            _aggregate_transfer(transfer).select(*MATCH_KEY, price),
            EVENT_MATCH_KEY,
            scatter=("event_ts",),
        )

    # Collect daily totals into an array to keep one row per join key. Its size is bounded by the number of dates.
    daily_by_key = _aggregate_transfer(
        transfer, to_date("event_ts").alias("day")
    ).groupBy(*MATCH_KEY)
    daily_totals = daily_by_key.agg(
        collect_list(struct("day", "total_cpm", "transfer_rows")).alias("days")
    )
    days_in_window = (
        f"filter(days, entry -> {window.holds('entry.day', 'to_date(event_ts)')})"
    )

    def build_sum_expr(field: str, sql_type: str) -> str:
        merge_expr = f"(total, value) -> CAST(coalesce(total, 0) + value AS {sql_type})"
        return f"aggregate({days_in_window}.{field}, CAST(NULL AS {sql_type}), {merge_expr}) AS {field}"

    joined = lookup(impressions, daily_totals, EVENT_MATCH_KEY, scatter=("event_ts",))
    with_totals = joined.selectExpr(
        "*",
        build_sum_expr("total_cpm", PRICE_SUM),
        build_sum_expr("transfer_rows", "bigint"),
    )
    return with_totals.select(*events.columns, price)


def gam_groups(
    events: DataFrame,
    transfer: DataFrame,
    mapping: DataFrame,
    pricing: Pricing = "sum",
    window: MatchWindow | None = None,
    **extra_aggs: Column,
) -> DataFrame:
    """Return the hourly rollup of GAM events, with `matched_events`, `actual_revenue` and any `extra_aggs`.

    Unmatched events fall back to their estimated price. An actual price of 0 still counts as a match.
    """
    return hourly_rollup(
        price_gam_events(strip_url_paths(events), transfer, pricing, window),
        mapping,
        matched_events=count("actual_cpm"),
        actual_revenue=revenue_at(coalesce("actual_cpm", "cpm")),
        **extra_aggs,
    )
