"""Ledger changes outside the hourly run: manual corrections, late-arriving events and advertiser renames."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, count_if, expr, lit

from adledger.functions.money import sum_where
from adledger.operators import edits
from adledger.operators.joins import lookup, split_by_batch_keys
from adledger.operators.mapping import get_effective_edits
from adledger.operators.rollup import sum_by_grain
from adledger.plans.commit import StepReport, commit, snapshot_revenue
from adledger.sources.frames import create_empty_df, union_all
from adledger.sources.schemas import GRAIN, LEDGER
from adledger.sources.scratch import materialize
from adledger.sources.statements import Values, with_expressions
from adledger.sources.table import distinct_dates
from adledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Sql:
    """A SQL expression used as an update value. It may contain `:name` parameter markers."""

    text: str


@dataclass(frozen=True)
class Delete:
    """Delete rows matching a SQL condition. `bound` holds the values for its `:name` parameter markers."""

    where: str
    bound: Values | None = None

    def apply(self, draft: DataFrame) -> DataFrame:
        flagged = with_expressions(draft, {"_hit": self.where}, self.bound)
        return edits.delete_where(flagged, "corrections", col("_hit")).select(
            draft.columns
        )


@dataclass(frozen=True)
class Update:
    """Update rows matching a SQL condition with literals, columns or `Sql` expressions. See `Delete` for `bound`."""

    where: str
    values: Mapping[str, object]
    bound: Values | None = None

    def apply(self, draft: DataFrame) -> DataFrame:
        sql_exprs = {
            f"_new_{name}": value.text
            for name, value in self.values.items()
            if isinstance(value, Sql)
        }
        flagged = with_expressions(draft, {"_hit": self.where, **sql_exprs}, self.bound)
        assignments = {
            name: col(f"_new_{name}") if isinstance(value, Sql) else lit(value)
            for name, value in self.values.items()
        }
        return edits.update_where(
            flagged, "corrections", col("_hit"), assignments
        ).select(draft.columns)


def apply_corrections(
    target: Warehouse, corrections: Sequence[Delete | Update]
) -> StepReport:
    """Apply deletes and updates in order, rewriting only the affected partitions in a single commit.

    A correction skips rows for which its condition evaluates to null.
    """

    def build_corrected_draft(df: DataFrame) -> DataFrame:
        draft = snapshot_revenue(edits.create_draft(df))
        for correction in corrections:
            draft = correction.apply(draft)
        return draft

    ledger = target.open(LEDGER)
    partition_expr = "struct(event_date, rounded_hour, event)"
    affected = build_corrected_draft(
        ledger.read().withColumn("prior_place", expr(partition_expr))
    ).filter("deleted_by IS NOT NULL OR updated_by IS NOT NULL")
    partitions = ledger.slots_of(
        affected.selectExpr(f"inline(array(prior_place, {partition_expr}))")
    )
    if not partitions:
        return StepReport("corrections")
    return commit(
        ledger,
        build_corrected_draft(ledger.read(partitions)),
        partitions,
        ["corrections"],
    )[0]


def merge_rollup(target: Warehouse, incoming: DataFrame, batch: str) -> StepReport:
    """Upsert a batch's hourly rollup into the ledger, adding to existing grain keys and inserting new ones.

    Only the batch's hours are rewritten. Existing rows with duplicate grain keys are merged if the key is in the
    batch; all other rows are unchanged. `batch` is an idempotency key, so a batch that was already merged is
    skipped. `incoming` is read more than once, so checkpoint it.
    """
    ledger, step = target.open(LEDGER), "merge"
    partitions = [] if ledger.has_applied(batch) else ledger.slots_of(incoming)
    if not partitions:
        log.info("batch %s is empty or already in the ledger", batch)
        return StepReport(step)

    if ledger.has_rows(partitions):
        candidates, unaffected = split_by_batch_keys(
            ledger.read(partitions), incoming, GRAIN
        )
        merged = ledger.gathered(
            _build_merge_draft(candidates, incoming, step), partitions
        )
        draft = union_all([snapshot_revenue(edits.create_draft(unaffected)), merged])
    else:
        empty_draft = edits.create_draft(create_empty_df(target.spark, LEDGER))
        draft = snapshot_revenue(
            edits.insert(empty_draft, step, ledger.gathered(incoming, partitions))
        )
    return commit(ledger, draft, partitions, [step], label=batch)[0]


def _build_merge_draft(
    existing: DataFrame, incoming: DataFrame, step: str
) -> DataFrame:
    """Build a draft that upserts `incoming` into `existing`, summing rows whose grain keys match exactly."""
    existing, incoming_keys = snapshot_revenue(existing), incoming.select(*GRAIN)
    matched, unmatched = (
        lookup(existing, incoming_keys, GRAIN, how, nulls_match=True)
        for how in ("left_semi", "left_anti")
    )
    upserted = sum_by_grain(
        union_all([matched, incoming]),
        prior_revenue=expr("coalesce(sum(prior_revenue), sum(revenue))"),
        inserted_by=expr(f"if(count(prior_revenue) = 0, '{step}', NULL)"),
        updated_by=expr(f"if(count(prior_revenue) > 0, '{step}', NULL)"),
    )
    return union_all([unmatched, upserted])


@dataclass(frozen=True)
class RenameReport:
    """Counts of rows whose advertiser changed and rows merged into another with the same grain key."""

    rows_renamed: int = 0
    rows_merged: int = 0


def restate_advertisers(target: Warehouse, mapping_edits: DataFrame) -> RenameReport:
    """Update the advertiser on rows of edited line items, then merge rows that share a grain key.

    The advertiser is part of the grain, so reconciliations miss rows with a stale name.
    """
    ledger = target.open(LEDGER)
    join_keys = {"line_item_id": "line_item"}
    effective_edits = materialize(get_effective_edits(mapping_edits))
    renamed = lookup(ledger.read(), effective_edits, join_keys, "inner").withColumns(
        {
            "renamed": expr("NOT advertiser <=> new_advertiser"),
            "advertiser": col("new_advertiser"),
        }
    )
    restated = materialize(
        sum_by_grain(renamed, renamed=count_if("renamed"), merged=count("*") - 1)
    )
    dates, *counts = (
        restated.filter("renamed > 0 OR merged > 0")
        .agg(collect_set("event_date"), sum_where("renamed"), sum_where("merged"))
        .first()
    )
    if dates:
        unaffected = lookup(
            ledger.read(dates),
            effective_edits,
            join_keys,
            "left_anti",
            scatter=LEDGER.columns,
        )
        combined = union_all([unaffected, restated.filter(ledger.on_dates(dates))])
        ledger.rewrite(ledger.gathered(combined, dates), dates)
    log.info("advertisers: %d rows renamed, %d merged", *counts)
    return RenameReport(*counts)
