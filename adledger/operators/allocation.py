"""Pro rata allocation of group-level amounts to individual rows by weight."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number

from adledger.functions.money import MONEY, pro_rata, pro_rata_remainder
from adledger.operators.joins import lookup


def allocate(
    df: DataFrame, amounts: DataFrame, group_keys: Sequence[str], weight_col: str
) -> DataFrame:
    """Add `share`: the row's pro rata portion of its group's `amount`, truncated to nine decimal places.

    The share is null if the group has a null key, no amount, or weights that sum to 0. Totals are
    aggregated and joined back instead of computed over a window, so groups can be arbitrarily large. This
    reads `df` twice; checkpoint it if it is expensive to compute.
    """
    total_weights = df.groupBy(*group_keys).agg(F.sum(weight_col).alias("_total"))
    group_totals = total_weights.join(
        amounts.selectExpr(*group_keys, "amount AS _amount"), list(group_keys)
    )
    allocated = lookup(df, group_totals, group_keys).withColumn(
        "share", pro_rata("_amount", weight_col, "_total")
    )
    return allocated.drop("_amount", "_total")


def allocate_exactly(
    df: DataFrame,
    amounts: DataFrame,
    group_keys: Sequence[str],
    weight_col: str,
    tie_break: str,
) -> DataFrame:
    """Return the rows of groups that have an `amount`, with a `share` column that sums to it exactly.

    Uses the largest remainder method in billionths of a dollar. Weights must be positive. Because it uses
    a window, it is intended for small, bounded groups, such as the hours of a day.
    """
    group_window = Window.partitionBy(*group_keys)
    remainder_window = group_window.orderBy(
        pro_rata_remainder("amount", weight_col, "_total").desc(), tie_break
    )
    residual = col("amount") - F.sum("_floor").over(group_window).cast(MONEY)
    return (
        df.join(amounts.select(*group_keys, "amount"), list(group_keys))
        .withColumn("_total", F.sum(weight_col).over(group_window))
        .withColumn("_floor", pro_rata("amount", weight_col, "_total"))
        .withColumns(
            {"_leftover": residual, "_place": row_number().over(remainder_window)}
        )
        .withColumn(
            "_extra",
            expr("if(_place > abs(_leftover) * 1000000000, 0, if(amount < 0, -1, 1))"),
        )
        .selectExpr(
            *df.columns, f"CAST(_floor + _extra * 0.000000001BD AS {MONEY}) AS share"
        )
    )
