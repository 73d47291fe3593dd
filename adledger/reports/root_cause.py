"""Root cause analysis that attributes week-over-week revenue change to ledger segments."""

from __future__ import annotations

import operator
from datetime import date
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import asc_nulls_last, bit_count, col, expr, grouping_id, lit

from adledger.functions.money import MONEY, money_sum, ratio
from adledger.functions.text import ad_format, blanks_to_null
from adledger.functions.times import date_literal
from adledger.periods import DAY
from adledger.sources.frames import create_local_df
from adledger.sources.scratch import materialize
from adledger.vocabulary import SYNDICATION

DIMENSIONS = ("organization_id", "network", "ad_format", "country", "advertiser")
REMAINDER_LABEL = "(everything else)"


def explain_change(
    ledger_df: DataFrame,
    week_end: date,
    target_share: float = 0.8,
    max_segments: int = 8,
) -> DataFrame:
    """Return the segments that explain `target_share` of the week-over-week change, up to `max_segments`.

    A segment filters on a subset of `DIMENSIONS` and is null in the others. Segments are selected greedily from
    the revenue not yet attributed, which avoids double counting. A final row holds the remainder,
    so `revenue_change` sums exactly to the total change.
    """
    remaining_df = materialize(_aggregate_week_over_week(ledger_df, week_end))
    before, after = remaining_df.agg(money_sum("before"), money_sum("after")).first()
    total_change, rows = after - before, []
    while (
        total_change
        and len(rows) < max_segments
        and (after - before) / total_change > 1 - Decimal(target_share)
    ):
        segment = _find_top_segment(remaining_df, rising=total_change > 0)
        filters = {
            name: segment[name] for name in DIMENSIONS if segment[name] is not None
        }
        label = ", ".join(f"{name}={value}" for name, value in filters.items())
        rows.append(
            (
                len(rows) + 1,
                label,
                *(segment[name] for name in DIMENSIONS),
                segment.before,
                segment.after,
            )
        )
        before = before - segment.before
        after = after - segment.after
        remaining_df = remaining_df.filter(
            ~reduce(
                operator.and_, (col(name).eqNullSafe(filters[name]) for name in filters)
            )
        )
    rows.append(
        (len(rows) + 1, REMAINDER_LABEL, *[None] * len(DIMENSIONS), before, after)
    )

    string_columns_ddl = ", ".join(
        f"{name} string" for name in ("segment", *DIMENSIONS)
    )
    schema = f"segment_rank int, {string_columns_ddl}, previous_revenue {MONEY}, revenue {MONEY}"
    return (
        create_local_df(ledger_df.sparkSession, rows, schema)
        .withColumn("revenue_change", expr("revenue - previous_revenue").cast(MONEY))
        .withColumn("share_of_change", ratio("revenue_change", lit(total_change)))
    )


def _aggregate_week_over_week(ledger_df: DataFrame, week_end: date) -> DataFrame:
    """Sum previous (`before`) and current (`after`) week revenue by `DIMENSIONS`, treating syndication as a network."""
    event_date = col("event_date")
    in_current_week = event_date > date_literal(week_end - 7 * DAY)
    two_weeks_df = ledger_df.filter(
        event_date.between(date_literal(week_end - 13 * DAY), date_literal(week_end))
    )
    network = expr(f"if(event = '{SYNDICATION}', '({SYNDICATION})', network)")
    return (
        two_weeks_df.withColumns({"ad_format": ad_format(), "network": network})
        .groupBy(DIMENSIONS[0], *blanks_to_null(*DIMENSIONS[1:]))
        .agg(
            money_sum("revenue", ~in_current_week).alias("before"),
            money_sum("revenue", in_current_week).alias("after"),
        )
    )


def _find_top_segment(revenue_df: DataFrame, rising: bool) -> Row:
    """Return the highest-scoring segment among those that changed in the same direction as the total.

    The score, squared change divided by size, favors narrow segments for local spikes and a whole network or country
    for broad drift. Segments that filter on a null are excluded as uninformative. Ties go to fewer dimensions.
    """
    segments_df = revenue_df.cube(*DIMENSIONS).agg(
        money_sum("before").alias("before"),
        money_sum("after").alias("after"),
        expr("sum(abs(before) + abs(after)) AS size"),
        (len(DIMENSIONS) - bit_count(grouping_id())).alias("fixed"),
    )
    has_non_null_keys = (
        f"fixed > 0 AND fixed = size(array_compact(array({', '.join(DIMENSIONS)})))"
    )
    candidates_df = segments_df.filter(has_non_null_keys).filter(
        "after > before" if rising else "after < before"
    )
    score = expr("pow(after - before, 2) / size")
    return candidates_df.orderBy(
        score.desc(), "fixed", *map(asc_nulls_last, DIMENSIONS)
    ).first()
