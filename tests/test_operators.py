"""Test the generic operators against brute-force reference implementations."""

from __future__ import annotations

from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.functions import col, expr, lit

from adledger.operators import edits, ordered
from adledger.operators.allocation import allocate, allocate_exactly
from adledger.operators.components import connected_components
from adledger.operators.joins import lookup
from adledger.operators.ordered import RunningAggregate, with_running_aggregates
from adledger.registry import all_queries
from adledger.sources.frames import create_local_df
from tests.compare import SQL_BY_QUERY, assert_matches_sql, row_counts
from tests.rows import values

TEXTS = ["a", "b", "", None]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_lookup_matches_plain_join(spark, how, nulls_match):
    keys = [(x, y) for x in TEXTS for y in TEXTS]
    df = create_local_df(
        spark,
        [(*key, n) for n, key in enumerate(keys * 2)],
        "x string, y string, n int",
    )
    # Spark's hash skips nulls, so (a, null) collides with (null, a), which is omitted from the lookup table.
    lookup_rows = [
        (*key, n) for n, key in enumerate(keys) if key not in [(None, "a"), ("b", "b")]
    ]
    lookup_df = create_local_df(spark, lookup_rows, "x string, y string, found int")
    eq_op = "<=>" if nulls_match else "="
    expected_df = df.join(
        lookup_df.toDF("p", "q", "found"), expr(f"x {eq_op} p AND y {eq_op} q"), how
    ).drop("p", "q")
    assert row_counts(
        lookup(df, lookup_df, ["x", "y"], how, nulls_match=nulls_match, scatter=["n"])
    ) == row_counts(expected_df)


@pytest.fixture(params=["whole groups", "cut groups"])
def group_handling(request, monkeypatch, settings):
    if request.param == "cut groups":
        monkeypatch.setattr(ordered, "HOT_GROUP_ROWS", 20)
        settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.mark.parametrize("keys", [["x", "y"], []])
def test_running_aggregates_match_brute_force(spark, group_handling, keys):
    rng = Random(1)
    groups = (
        [("a", None)] * 6 + [(None, "a")] * 3 + [(x, y) for x in TEXTS for y in TEXTS]
    )
    rows = [
        (*rng.choice(groups), at, rng.choice([None, *range(9)]))
        for at in [None, *range(300)]
    ]
    aggregates = {
        "total": RunningAggregate("sum", "v"),
        "rest": RunningAggregate("sum", "v", "after"),
        "next": RunningAggregate("min", "at", "after"),
        "highest": RunningAggregate("max", "v"),
    }

    def compute_expected(row: tuple) -> tuple:
        group = [other for other in rows if not keys or other[:2] == row[:2]]
        before = group[: group.index(row)]
        after = group[group.index(row) + 1 :]
        values_before, values_after = (
            [other[3] for other in side if other[3] is not None]
            for side in (before, after)
        )
        return (
            *row,
            sum(values_before),
            sum(values_after),
            after[0][2] if after else None,
            max(values_before, default=None),
        )

    df = create_local_df(
        spark, rng.sample(rows, len(rows)), "x string, y string, at int, v int"
    )
    assert row_counts(
        with_running_aggregates(df, keys, ["at"], aggregates)
    ) == dict.fromkeys(map(compute_expected, rows), 1)


def test_running_count_has_no_gaps_for_duplicate_rows(spark, group_handling):
    duplicates_df = spark.range(0, 400, numPartitions=8).selectExpr(
        "'same' AS key", "id * 0 AS at"
    )
    assert values(
        with_running_aggregates(
            duplicates_df, ["key"], ["at"], {"n": RunningAggregate("sum", "1")}
        ),
        "n",
    ) == list(range(400))


@pytest.mark.parametrize(
    "name",
    [
        "gam_nearest_actual",
        "gam_one_to_one_matching",
        "advertiser_at_event_time",
        "advertiser_concentration",
        "mapping_history",
        "cpm_percentiles",
        "unmapped_line_items",
    ],
)
def test_ordered_queries_match_sql_when_hot_groups_are_split(
    spark, awkward_dir, monkeypatch, settings, name
):
    monkeypatch.setattr(ordered, "HOT_GROUP_ROWS", 2)
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_matches_sql(
        all_queries()[name](spark, str(awkward_dir)), SQL_BY_QUERY[name], awkward_dir
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(2)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 150)),
        (7, 7),
        (300, 300),
    ]
    edges += [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(45)]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))

    result_df = connected_components(create_local_df(spark, edges, "a int, b int"))
    expected = [
        (node, min(members))
        for node, members in component_by_node.items()
        if node != min(members)
    ]
    assert values(result_df, "node", "component") == sorted(expected)


def test_allocation_share_is_null_for_cells_without_amount_or_weight(spark):
    rows = [("a", 3), ("a", 1), ("unreported", 1), ("weightless", 0), (None, 1)]
    amounts = [(cell, Decimal(100)) for cell in ("a", "weightless", None)]
    allocated_df = allocate(
        create_local_df(spark, rows, "cell string, w bigint"),
        create_local_df(spark, amounts, "cell string, amount decimal(28,9)"),
        ["cell"],
        "w",
    )
    assert values(allocated_df, "share") == [None, None, None, 25, 75]


@pytest.mark.parametrize(
    ("nanos", "weights", "expected"),
    [
        (100, [1, 1, 1], [34, 33, 33]),
        (-100, [1, 1, 1], [-34, -33, -33]),
        (2, [1, 3, 3], [0, 1, 1]),
        (0, [2], [0]),
    ],
)
def test_exact_allocation_uses_largest_remainder_method(
    spark, nanos, weights, expected
):
    weights_df = create_local_df(
        spark,
        [("a", *pair) for pair in enumerate(weights)],
        "cell string, hour int, w bigint",
    )
    amounts_df = create_local_df(
        spark, [("a", Decimal(nanos).scaleb(-9))], "cell string, amount decimal(28,9)"
    )
    shares = values(
        allocate_exactly(weights_df, amounts_df, ["cell"], "w", "hour"), "hour", "share"
    )
    assert [share.scaleb(9) for _, share in shares] == expected


def test_edits_apply_only_to_non_deleted_rows_matching_condition(spark):
    draft = edits.create_draft(
        create_local_df(spark, [(1, 10), (2, 20), (None, 30)], "a int, b int")
    )
    draft = edits.delete_where(draft, "first", col("a") == 1)
    draft = edits.update_where(
        draft, "second", col("a") > 0, {"a": col("b"), "b": col("a")}
    )
    assert values(draft, "a", "b", "deleted_by", "updated_by") == [
        (None, 30, None, None),
        (1, 10, "first", None),
        (20, 2, None, "second"),
    ]
    with pytest.raises(ValueError, match="unknown columns: c"):
        edits.update_where(draft, "third", lit(True), {"c": lit(1)})
