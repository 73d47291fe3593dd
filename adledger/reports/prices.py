"""Exact and approximate percentiles of impression CPM."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from adledger.functions.events import event_date, is_impression
from adledger.functions.money import PRICE
from adledger.functions.text import blanks_to_null
from adledger.operators.ordered import RunningAggregate, with_running_aggregates
from adledger.sources.scratch import materialize

# A KLL sketch of this size has a normalized rank error below 0.04% with 99% confidence.
SKETCH_SIZE = 8192


def exact_percentiles(
    events: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Compute nearest-rank CPM percentiles per organization, network and format, without interpolation.

    Uses a cumulative count over the distinct prices to avoid holding an entire group in memory.
    """
    group_cols = ["organization_id", "network", "media_type"]
    histogram = (
        events.filter(is_impression())
        .groupBy(group_cols[0], *blanks_to_null(*group_cols[1:]), "cpm")
        .count()
    )
    running_aggs = {
        "cheaper": RunningAggregate("sum", "count"),
        "dearer": RunningAggregate("sum", "count", "after"),
    }
    percentile_exprs = [
        expr(
            f"min(cpm) FILTER (WHERE 100 * (cheaper + count) >= {p} * (cheaper + count + dearer)) AS p{p}"
        )
        for p in percentiles
    ]
    cumulative_counts = with_running_aggregates(
        materialize(histogram), group_cols, ["cpm"], running_aggs
    )
    return cumulative_counts.groupBy(*group_cols).agg(
        F.sum("count").alias("impressions"), *percentile_exprs
    )


def approximate_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate daily CPM quantiles per network and format in one pass, shuffling only sketches.

    The sketch stores prices as integer micros, so each quantile exactly equals an observed price.
    """
    sketch = expr(
        f"kll_sketch_agg_bigint(bigint(cpm * 1000000), {SKETCH_SIZE}) AS sketch"
    )
    grouped = events.filter(is_impression()).groupBy(
        event_date(), *blanks_to_null("network", "media_type")
    )
    quantile_exprs = (
        f"CAST(kll_sketch_get_quantile_bigint(sketch, {p / 100}D) * 0.000001BD AS {PRICE}) AS p{p}"
        for p in percentiles
    )
    return grouped.agg(count("*").alias("impressions"), sketch).selectExpr(
        "* EXCEPT (sketch)", *quantile_exprs
    )
