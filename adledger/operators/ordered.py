"""Skew-tolerant running aggregates and previous/next row lookups over ordered groups.

A window function processes each group in a single task, which works for all but the largest groups. Skewed
groups are detected first and range-partitioned into slices of equal size. Windows then run within each slice,
and a small broadcast table supplies the aggregates from the group's other slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, spark_partition_id

from adledger.sources.scratch import materialize

# A group is split if it has at least HOT_GROUP_ROWS rows and is among the MAX_HOT_GROUPS largest, so no
# unsplit group holds more than 0.1% of a large input.
HOT_GROUP_ROWS = 200_000
MAX_HOT_GROUPS = 1000
SAMPLED_ROWS_PER_HOT_GROUP = 100

_COMBINE = {
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
    "min": "least({}, {})",
    "max": "greatest({}, {})",
}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of a SQL expression over the rows preceding or following each row in a group.

    The current row is excluded. For an empty window frame, sum returns 0 and min and max return null. Taking the
    max over preceding rows of a struct that starts with the sort columns gives the previous row, for as-of joins.
    """

    function: Literal["sum", "min", "max"]
    value: str
    side: Literal["before", "after"] = "before"

    def over(
        self, value: str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> str:
        direction = "ASC NULLS FIRST" if self.side == "before" else "DESC NULLS LAST"
        ordering = ", ".join(f"{column} {direction}" for column in order_by)
        return (
            f"{self.function}({value}) OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {ordering} "
            "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        )

    def combine(self, left: str, right: str) -> str:
        return _COMBINE[self.function].format(left, right)


RunningAggregates = Mapping[str, RunningAggregate]


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggs: RunningAggregates,
) -> DataFrame:
    """Add a column for each running aggregate. `rows` is read more than once, so checkpoint it if it is expensive.

    Args:
        keys: Grouping columns, with nulls treated as equal. If empty, all rows form one group.
        order_by: SQL expressions to sort by, ascending with nulls first. The order of ties is nondeterministic.
    """
    keyed = rows.selectExpr("*", f"xxhash64({', '.join(keys) or 0}) AS _group")
    skewed_groups = _find_skewed_groups(keyed)
    is_skewed = expr(
        f"_group IN ({', '.join(map(str, skewed_groups))})"
        if skewed_groups
        else "false"
    )
    window_exprs = [
        f"{agg.combine(agg.over(agg.value, ['_group', *keys], order_by), 'NULL')} AS {name}"
        for name, agg in aggs.items()
    ]
    unskewed = keyed.filter(~is_skewed).selectExpr(*rows.columns, *window_exprs)
    if not skewed_groups:
        return unskewed
    return unskewed.unionByName(
        _aggregate_in_slices(keyed.filter(is_skewed), keys, order_by, aggs).select(
            unskewed.columns
        )
    )


def _find_skewed_groups(df: DataFrame) -> list[int]:
    """Return the hashes of the largest groups. Sampling affects only the execution strategy, not the aggregates."""
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_GROUP / HOT_GROUP_ROWS)
    sizes = df.select("_group").sample(fraction, seed=0).groupBy("_group").count()
    largest = (
        sizes.filter(f"count >= {fraction * HOT_GROUP_ROWS}")
        .orderBy(desc("count"))
        .limit(MAX_HOT_GROUPS)
    )
    return [group_hash for group_hash, _ in largest.collect()]


def _aggregate_in_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], aggs: RunningAggregates
) -> DataFrame:
    # Break ties by input partition ID so that even identical rows can be split. Checkpoint so that every
    # consumer and task retry sees the same range boundaries.
    partitioned = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        "_group", *keys, *map(expr, order_by), "_origin"
    )
    sliced = materialize(partitioned.withColumn("_slice", spark_partition_id()))
    window_exprs = [
        f"{agg.over(agg.value, ['_slice', '_group', *keys], order_by)} AS _inside_{name}"
        for name, agg in aggs.items()
    ]
    join_condition = " AND ".join(
        f"{name} <=> _piece.{name}" for name in ["_slice", *keys]
    )
    combined_exprs = [
        f"{agg.combine(f'_inside_{name}', f'_carried_{name}')} AS {name}"
        for name, agg in aggs.items()
    ]
    return (
        sliced.selectExpr("*", *window_exprs)
        .join(
            broadcast(_cross_slice_aggregates(sliced, keys, aggs)),
            expr(join_condition),
            "left",
        )
        .selectExpr("*", *combined_exprs)
    )


def _cross_slice_aggregates(
    sliced: DataFrame, keys: Sequence[str], aggs: RunningAggregates
) -> DataFrame:
    """For each group and slice, compute the aggregates over the group's preceding or following slices.

    The row count is at most the number of slices plus skewed groups, so this is safe to broadcast at any input size.
    """
    partial_aggs = sliced.groupBy("_group", "_slice", *keys).agg(
        *(
            expr(f"{agg.function}({agg.value}) AS _whole_{name}")
            for name, agg in aggs.items()
        )
    )
    cross_slice_exprs = [
        f"{agg.over(f'_whole_{name}', ['_group', *keys], ['_slice'])} AS _carried_{name}"
        for name, agg in aggs.items()
    ]
    return partial_aggs.selectExpr(
        f"struct({', '.join(['_slice', *keys])}) AS _piece", *cross_slice_exprs
    )
