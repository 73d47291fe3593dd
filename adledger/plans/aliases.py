"""Recover partner revenue that is missing from the ledger because of misspelled names in reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from adledger.functions.events import is_partner_impression
from adledger.functions.logic import is_not_true
from adledger.functions.money import MONEY
from adledger.operators.aliases import report_aliases, resolve_names
from adledger.operators.joins import split_by_batch_keys
from adledger.operators.partners import (
    CELL_KEY,
    event_payers,
    report_slices,
    allocate_report_revenue,
    with_cell,
    with_payer,
)
from adledger.operators.reconcile import partner_restatement
from adledger.operators.rollup import hourly_rollup, with_event_group
from adledger.plans.commit import StepReport, commit_restatement
from adledger.sources.frames import union_all
from adledger.sources.schemas import (
    AD_EVENTS,
    COUNT,
    LEDGER,
    MAPPING,
    PARTNER_REPORTS,
    USD,
    TableSpec,
    required,
)
from adledger.sources.sections import HOURS, get_section_partitions
from adledger.sources.table import distinct_dates
from adledger.sources.warehouse import Warehouse

PARTNER_ALIASES = TableSpec(
    "partner_aliases",
    (
        required("column_name"),
        required("name"),
        required("resolved_name"),
        required("report_rows", COUNT),
        required("revenue", USD),
    ),
)


def reconcile_with_aliases(sources: Warehouse, target: Warehouse) -> StepReport:
    """Allocate reported revenue for all dates using resolved names, and store the aliases for review."""
    reports = sources.read(PARTNER_REPORTS)
    aliases = target.store(
        PARTNER_ALIASES, report_aliases(reports, sources.read(AD_EVENTS))
    ).read()
    dates = distinct_dates(reports, "report_date")
    restatement = partner_restatement(
        event_payers(sources.read(AD_EVENTS, dates)), resolve_names(reports, aliases)
    )
    return commit_restatement(
        target.open(LEDGER), restatement, get_section_partitions(dates, *HOURS)
    )


def with_recovered_revenue(sources: Warehouse, target: Warehouse) -> DataFrame:
    """Return the reconciled ledger with `revenue_without_aliases` and the `recovered_revenue` from renamed reports.

    Aliases affect only partner rows that match the date, property and geo of a renamed report. Only those rows
    are recomputed and shuffled; all others have the same revenue with or without aliases.
    """
    events = sources.read(AD_EVENTS)
    reports = sources.read(PARTNER_REPORTS)
    ledger = target.read(LEDGER)
    renamed_reports = resolve_names(reports, target.read(PARTNER_ALIASES)).filter(
        "renamed"
    )
    join_keys = [name for name in CELL_KEY if name != "partner_name"]

    def split_affected(df: DataFrame, date_expr: str) -> list[DataFrame]:
        keyed = with_cell(df.filter(is_partner_impression()), date_expr, "NULL")
        return [
            part.drop(*CELL_KEY)
            for part in split_by_batch_keys(
                keyed, report_slices(renamed_reports), join_keys
            )
        ]

    impressions, _ = split_affected(events, "to_date(event_ts)")
    affected, unaffected = split_affected(ledger, "event_date")
    estimates = with_payer(
        hourly_rollup(impressions, sources.read(MAPPING)), event_payers(impressions)
    )
    baseline = allocate_report_revenue(estimates, reports).selectExpr(
        "* EXCEPT (share)", "coalesce(share, revenue) AS plain"
    )
    comparison = with_event_group(
        affected, allocate_report_revenue(baseline, renamed_reports), "plain", "share"
    )
    return union_all(
        [comparison, unaffected, ledger.filter(is_not_true(is_partner_impression()))]
    ).selectExpr(
        *LEDGER.columns,
        "coalesce(plain, revenue) AS revenue_without_aliases",
        f"CAST(coalesce(share, 0) AS {MONEY}) AS recovered_revenue",
    )
