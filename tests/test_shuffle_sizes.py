"""Test that reconciliation shuffles only the rows that can change, and each column only once."""

from __future__ import annotations

from decimal import Decimal

from adledger.operators.joins import lookup
from adledger.plans import aliases
from tests.rows import gam_event, partner_event, partner_report, values


def test_lookup_does_not_duplicate_join_keys_in_shuffle(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(10).selectExpr("string(id) AS site", "string(id % 3) AS unit")
    joined_df = lookup(
        df, df.selectExpr("*", "1 AS value"), ["site", "unit"], nulls_match=True
    )
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    _, left_plan, right_plan = plan.split("Exchange hashpartitioning")
    assert "struct(" in right_plan and "struct(" not in left_plan


def test_recovered_revenue_is_computed_only_for_aliased_reports(answer, monkeypatch):
    original_join = aliases.with_event_group
    join_inputs = []
    monkeypatch.setattr(
        aliases,
        "with_event_group",
        lambda df, *args: join_inputs.append(df) or original_join(df, *args),
    )
    misspelled_report = partner_report(
        partner_name=partner_report()["partner_name"].upper() + "!"
    )
    ledger_df = answer(
        "partner_alias_reconciliation",
        ad_events=[
            partner_event(),
            partner_event(country="XB"),
            gam_event(country="XC"),
        ],
        demand_partner_reports=[misspelled_report, partner_report(geo="xb")],
    )
    estimate = Decimal("0.001")
    expected = [
        ("XA", 100, estimate, 100),
        ("XB", 100, 100, 0),
        ("XC", estimate, estimate, 0),
    ]
    assert (
        values(
            ledger_df,
            "country",
            "revenue",
            "revenue_without_aliases",
            "recovered_revenue",
        )
        == expected
    )
    assert [df.count() for df in join_inputs] == [1]
