"""Exact decimal arithmetic for monetary values.

Prices are CPMs (USD per thousand impressions) with scale 6, so revenue is exact at scale 9. Unlike
floating point, decimals keep totals independent of row order and partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide, when

PRICE = "decimal(18,6)"
MONEY = "decimal(28,9)"
# Spark reduces the scale of a product whose precision exceeds 38, so sums are cast to this type first.
PRICE_SUM = "decimal(28,6)"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def sum_where(value: Column | str, condition: Column | None = None) -> Column:
    """Sum `value` over rows matching the condition, returning 0 if there are none."""
    filtered_value = value if condition is None else when(condition, _to_column(value))
    return coalesce(F.sum(filtered_value), lit(0))


def money_sum(amount: Column | str, condition: Column | None = None) -> Column:
    """Return `sum_where` cast to `MONEY`. Without the cast, adding two sums loses a decimal place."""
    return sum_where(amount, condition).cast(MONEY)


def cpm_to_revenue(cpm: Column | str) -> Column:
    """Convert a CPM, or a sum of CPMs, to revenue."""
    return (_to_column(cpm).cast(PRICE_SUM) * expr("0.001BD")).cast(MONEY)


def revenue_at(cpm: Column | str, condition: Column | None = None) -> Column:
    """Sum revenue at the given CPM over impressions matching the condition."""
    return cpm_to_revenue(sum_where(cpm, condition))


def mean_price(total: str, count: str) -> Column:
    """Return `total / count`, rounded once to six decimal places, half away from zero."""
    micros = f"CAST({total} * 1000000 AS DECIMAL(30,0))"
    rounding_offset = f"if({total} < 0, -{count}, {count})"
    return expr(
        f"CAST(((2 * {micros} + {rounding_offset}) DIV (2 * {count})) * 0.000001BD AS {PRICE})"
    )


def _weighted_nanos(amount: str, weight: str) -> str:
    return f"(CAST({amount} * 1000000000 AS DECIMAL(28,0)) * {weight})"


def pro_rata(amount: str, weight: str, total: str) -> Column:
    """Return `amount * weight / total`, truncated toward zero at nine decimal places; null if `total` is 0.

    Decimal division rounds, so the remainder is subtracted first to make the division exact.
    """
    nanos = _weighted_nanos(amount, weight)
    divisor = f"nullif({total}, 0)"
    quotient = f"CAST(({nanos} - {nanos} % {divisor}) / {divisor} AS DECIMAL(28,0))"
    return expr(f"CAST({quotient} * 0.000000001BD AS {MONEY})")


def pro_rata_remainder(amount: str, weight: str, total: str) -> Column:
    """Return the absolute remainder truncated by `pro_rata`, in units of one nanodollar divided by `total`."""
    return expr(f"abs({_weighted_nanos(amount, weight)} % nullif({total}, 0))")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double; null if the denominator is 0 or null."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )
