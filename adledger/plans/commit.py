"""Commit ledger drafts and report the changes made by each step."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, count_if, expr, struct

from adledger.functions.money import money_sum
from adledger.operators.edits import NOT_DELETED, CHANGE_COLUMNS, create_draft
from adledger.operators.reconcile import Restatement, restate
from adledger.sources.sections import Scope
from adledger.sources.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StepReport:
    """Row counts and revenue change for one step. A row counts as updated even if its value did not change."""

    step: str
    rows_deleted: int = 0
    rows_inserted: int = 0
    rows_updated: int = 0
    revenue_change: Decimal = Decimal(0)


def snapshot_revenue(draft: DataFrame) -> DataFrame:
    """Copy `revenue` to `prior_revenue` before any update so `commit` can compute each step's revenue change."""
    return draft.withColumn("prior_revenue", col("revenue"))


def commit(
    ledger: Table,
    draft: DataFrame,
    scope: Scope,
    steps: Sequence[str],
    label: str | None = None,
) -> list[StepReport]:
    """Overwrite `scope` with the draft's non-deleted rows and return a report for each step.

    Metrics are read from the staged data, so they do not recompute the draft and are unaffected by task retries.
    """
    with ledger.rewriting(draft, scope, keep=NOT_DELETED, label=label) as staged:
        # One row per combination of step names.
        change_stats = (
            staged.groupBy(*CHANGE_COLUMNS)
            .agg(
                expr("count(*) AS rows"),
                expr("sum(prior_revenue) AS old"),
                expr("sum(revenue) AS new"),
            )
            .collect()
        )
    return _log_reports([_build_step_report(step, change_stats) for step in steps])


def commit_restatement(
    ledger: Table, restatement: Restatement, scope: Scope
) -> StepReport:
    """Apply a restatement to the stored rows in `scope`. Rows it does not cover are copied without a shuffle."""

    def reprice_and_repartition(df: DataFrame) -> DataFrame:
        return ledger.gathered(restatement.with_actual_revenue(df), scope)

    existing = snapshot_revenue(create_draft(ledger.read(scope)))
    draft = restate(
        existing, [replace(restatement, with_actual_revenue=reprice_and_repartition)]
    )
    return commit(ledger, draft, scope, [restatement.step])[0]


def overwrite_scope(
    ledger: Table, df: DataFrame, scope: Scope, step_filters: Mapping[str, Column]
) -> list[StepReport]:
    """Overwrite `scope` with `df`, which must not be derived from the ledger. `step_filters` selects each step's rows.

    No existing rows are kept, so staging is skipped: new rows are written once, and a rerun fixes an interrupted write.
    """

    def compute_totals() -> Row:
        metrics = (
            struct(count_if(condition), money_sum("revenue", condition))
            for condition in step_filters.values()
        )
        return ledger.read(scope).agg(*metrics).first()

    totals_before = compute_totals()
    ledger.replace(ledger.gathered(df, scope), scope)
    changes = zip(step_filters, totals_before, compute_totals())
    return _log_reports(
        [
            StepReport(step, old[0], new[0], revenue_change=new[1] - old[1])
            for step, old, new in changes
        ]
    )


def _log_reports(reports: list[StepReport]) -> list[StepReport]:
    for report in reports:
        log.info(
            "%s: %d rows deleted, %d inserted, %d updated",
            report.step,
            report.rows_deleted,
            report.rows_inserted,
            report.rows_updated,
        )
    return reports


def _build_step_report(step: str, change_stats: Sequence[Row]) -> StepReport:
    def sum_metric(change_column: str, metric: str) -> int | Decimal:
        return sum(
            row[metric] or 0 for row in change_stats if row[change_column] == step
        )

    update_delta = sum_metric("updated_by", "new") - sum_metric("updated_by", "old")
    return StepReport(
        step,
        rows_deleted=sum_metric("deleted_by", "rows"),
        rows_inserted=sum_metric("inserted_by", "rows"),
        rows_updated=sum_metric("updated_by", "rows"),
        revenue_change=Decimal(
            sum_metric("inserted_by", "old")
            - sum_metric("deleted_by", "new")
            + update_delta
        ),
    )
