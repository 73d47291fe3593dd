"""Calibration of estimated revenue to reported revenue using per-partner and per-country correction factors.

The factors come from iterative proportional fitting (Deming and Stephan, 1940): scale each partner's cells
to its reported total, then each country's, and repeat until convergence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from adledger.functions.money import money_sum, revenue_at
from adledger.operators.partners import CELL_KEY, impressions_in_cells, report_totals
from adledger.sources.scratch import materialize

PAIR_KEY = ("partner_name", "geo")
TOLERANCE = 1e-12
MAX_ITERATIONS = 100_000
ITERATIONS_PER_CHECK = 5


def matched_totals(events: DataFrame, reports: DataFrame) -> DataFrame:
    """Sum estimated and reported revenue per partner and geo over cells that have both, keeping positive totals."""
    estimates = (
        impressions_in_cells(events)
        .groupBy(*CELL_KEY)
        .agg(revenue_at("cpm").alias("estimate"))
    )
    return (
        estimates.join(report_totals(reports), list(CELL_KEY))
        .groupBy(*PAIR_KEY)
        .agg(
            money_sum("estimate").alias("estimated_revenue"),
            money_sum("amount").alias("reported_revenue"),
        )
        .filter("estimated_revenue > 0 AND reported_revenue > 0")
    )


def calibrate(totals: DataFrame) -> DataFrame:
    """Add `factor`, the product of the partner and geo correction factors, to the output of `matched_totals`.

    There is one row per partner and country pair, so the window partitions stay small
    regardless of event volume.
    """
    fitted = materialize(totals.withColumn("factor", lit(1.0)))
    for _ in range(0, MAX_ITERATIONS, ITERATIONS_PER_CHECK):
        for _ in range(ITERATIONS_PER_CHECK):
            fitted = fitted.withColumn("before", col("factor"))
            for partition_col in PAIR_KEY:
                target_total, fitted_total = (
                    f"sum({revenue_expr}) OVER (PARTITION BY {partition_col})"
                    for revenue_expr in (
                        "double(reported_revenue)",
                        "double(estimated_revenue) * factor",
                    )
                )
                fitted = fitted.withColumn(
                    "factor", expr(f"factor * {target_total} / {fitted_total}")
                )
        fitted = materialize(fitted)
        if fitted.filter(f"abs(factor / before - 1) > {TOLERANCE}").isEmpty():
            return fitted.drop("before")
    raise ArithmeticError(f"the factors did not settle in {MAX_ITERATIONS} sweeps")
