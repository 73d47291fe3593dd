"""Replace estimated revenue with actual revenue.

GAM rows, partner rows and all other rows are disjoint, so each set is processed in a separate branch and
only the rows that can change are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from adledger.functions.events import is_gam, is_never_repriced, is_partner_impression
from adledger.functions.logic import is_not_true
from adledger.operators import edits
from adledger.operators.gam import MatchWindow, Pricing, gam_groups
from adledger.operators.partners import (
    payer_groups,
    allocate_report_revenue,
    with_payer,
)
from adledger.operators.rollup import hourly_rollup, with_event_group
from adledger.sources.frames import union_all
from adledger.sources.schemas import GRAIN
from adledger.vocabulary import HOUSE_SSP


def reconciled_rollup(
    events: DataFrame,
    mapping: DataFrame,
    transfer: DataFrame,
    reports: DataFrame,
    pricing: Pricing = "sum",
    window: MatchWindow | None = None,
    payers: DataFrame | None = None,
) -> DataFrame:
    """Build hourly ledger rows from events, using actual revenue where available and estimates otherwise.

    `revenue_status` is `actual`, `estimate`, or `partial` if only some of a row's events have an actual price.
    Pass precomputed `payer_groups` as `payers` to avoid rebuilding the partner rows from events.
    """

    def to_ledger_rows(
        groups: DataFrame, revenue_expr: str, is_actual: str, is_partial: str = "false"
    ) -> DataFrame:
        status = f"CASE WHEN {is_actual} THEN 'actual' WHEN {is_partial} THEN 'partial' ELSE 'estimate' END"
        return groups.selectExpr(
            *GRAIN,
            f"{revenue_expr} AS revenue",
            "event_count",
            f"{status} AS revenue_status",
        )

    gam = gam_groups(events, transfer, mapping, pricing, window)
    partner = allocate_report_revenue(
        payer_groups(events, mapping) if payers is None else payers, reports
    )
    other = hourly_rollup(events.filter(is_never_repriced()), mapping)
    return union_all(
        [
            to_ledger_rows(
                gam,
                "actual_revenue",
                is_actual="matched_events = event_count",
                is_partial="matched_events > 0",
            ),
            to_ledger_rows(
                partner, "coalesce(share, revenue)", is_actual="share IS NOT NULL"
            ),
            to_ledger_rows(other, "revenue", is_actual=f"network = '{HOUSE_SSP}'"),
        ]
    )


@dataclass(frozen=True)
class Restatement:
    """A revenue update for existing ledger rows: a row filter and a transform that adds `actual_revenue`."""

    step: str
    scope: Column
    with_actual_revenue: Callable[[DataFrame], DataFrame]


def gam_restatement(
    events: DataFrame,
    mapping: DataFrame,
    transfer: DataFrame,
    pricing: Pricing = "sum",
    *,
    matched_only: bool = False,
) -> Restatement:
    """Build a restatement that reprices each stored GAM row from all events at its grain, including late arrivals.

    With `matched_only`, a row is left unchanged if none of its events has an actual price.
    """
    groups = gam_groups(events, transfer, mapping, pricing)
    if matched_only:
        groups = groups.filter("matched_events > 0")
    return Restatement(
        "gam", is_gam(), lambda df: with_event_group(df, groups, "actual_revenue")
    )


def partner_restatement(payers: DataFrame, reports: DataFrame) -> Restatement:
    """Build a restatement that allocates reported revenue to stored partner rows, using payers from `event_payers`."""

    def with_allocated_revenue(df: DataFrame) -> DataFrame:
        allocated = allocate_report_revenue(with_payer(df, payers), reports)
        return allocated.withColumnRenamed("share", "actual_revenue").drop("payer")

    return Restatement("partner", is_partner_impression(), with_allocated_revenue)


def restate(draft: DataFrame, restatements: Sequence[Restatement]) -> DataFrame:
    """Set `revenue` to the actual where available, without adding or removing rows or changing event counts."""
    restated_dfs, remaining = [], draft
    for restatement in restatements:
        in_scope = restatement.with_actual_revenue(
            draft.filter(restatement.scope & expr(edits.NOT_DELETED))
        )
        actual = col("actual_revenue")
        updated = edits.update_where(
            in_scope, restatement.step, actual.isNotNull(), {"revenue": actual}
        )
        restated_dfs.append(updated.drop("actual_revenue"))
        remaining = remaining.filter(
            is_not_true(restatement.scope & expr(edits.NOT_DELETED))
        )
    return union_all([remaining, *restated_dfs])
