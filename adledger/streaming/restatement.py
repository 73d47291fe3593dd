"""Streaming jobs that restate the ledger when data arrives from an external feed.

Each job stores the micro-batch, then recomputes the affected ledger rows from all data received so far. There are
no running totals, so the jobs are idempotent and independent of arrival order. The event columns they need are
stored in narrow derived tables, so a date's raw events are reread only if they change.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType

from adledger.functions.events import is_gam
from adledger.operators import edits
from adledger.operators.feeds import DAILY_FEEDS
from adledger.operators.gam import EVENT_MATCH_KEY, MATCH_KEY, keyed_transfer
from adledger.operators.joins import semi_join_batch, split_by_batch_keys
from adledger.operators.partners import CELL_KEY, event_payers, report_slices, with_cell
from adledger.operators.reconcile import gam_restatement, partner_restatement
from adledger.operators.rollup import EVENT_GRAIN, with_grain, strip_url_paths
from adledger.plans.commit import commit, commit_restatement, snapshot_revenue
from adledger.sources.schemas import (
    AD_EVENTS,
    BATCH_ID,
    COUNT,
    GAM_TRANSFER,
    LEDGER,
    MAPPING,
    PARTNER_REPORTS,
    TIME,
    TableSpec,
    optional,
    required,
)
from adledger.sources.scratch import materialize
from adledger.sources.sections import EVENT_SECTION, OTHER, get_section_partitions
from adledger.sources.table import Table
from adledger.sources.warehouse import Warehouse
from adledger.streaming.runner import AVAILABLE_NOW, Pace, select_table_rows, start

# GAM events projected to the columns needed for pricing. Looking up a batch's events scans only the two hashes.
GAM_INDEX = TableSpec(
    "gam_event_index",
    (
        required("key_hash", COUNT),
        required("grain_hash", COUNT),
        *(
            field
            for field in AD_EVENTS.fields
            if field.name not in ("paying_entity", "received_at")
        ),
    ),
    dated_by="event_ts",
    section=EVENT_SECTION,
)

# Price totals per match key and data transfer batch, partitioned by the date of the key's latest row.
GAM_PRICE_TOTALS = TableSpec(
    "gam_price_totals",
    (
        required("key_hash", COUNT),
        required("session_id"),
        required("line_item_id"),
        required("event_ts", TIME),
        required("cpm_usd", DecimalType(28, 6)),
        required(BATCH_ID, COUNT),
    ),
    dated_by="event_ts",
)

EVENT_PAYERS = replace(
    LEDGER,
    name="event_payers",
    fields=(
        *(field for field in LEDGER.fields if field.name in EVENT_GRAIN),
        optional("payer"),
    ),
    section=None,
)


def arrivals_of(spec: TableSpec) -> TableSpec:
    """Return the spec of the table that stores all rows received so far from a feed's stream."""
    return spec.by_batch(f"{spec.name}_arrivals")


def _refresh_derived_table(
    sources: Warehouse,
    target: Warehouse,
    spec: TableSpec,
    transform: Callable[[DataFrame], DataFrame],
) -> Table:
    """Incrementally refresh a table derived from raw events, rebuilding the dates whose event files changed."""
    events_table = sources.table(AD_EVENTS)
    derived_table = target.open(spec)
    stale_versions = {
        day: version
        for day, version in events_table.versions().items()
        if not derived_table.has_applied(version)
    }
    if stale_versions:
        partitions = None if None in stale_versions else list(stale_versions)
        derived_df = transform(events_table.read(partitions))
        if spec.section:
            partitions = [
                *(partitions or derived_table.partition_dates()),
                *derived_table.slots_of(derived_df),
            ]
        derived_table.replace(
            derived_table.gathered(derived_df, partitions), partitions
        )
        for version in stale_versions.values():
            derived_table.mark_applied(version)
    return derived_table


def _build_event_index(events: DataFrame) -> DataFrame:
    gam_events_df = strip_url_paths(events.filter(is_gam()))
    key_hash = xxhash64(*map(expr, EVENT_MATCH_KEY.values())).alias("key_hash")
    with_grain_df = with_grain(
        gam_events_df.select("*", key_hash, struct("*").alias("as_sent"))
    )
    return with_grain_df.select(
        "key_hash", xxhash64(*EVENT_GRAIN).alias("grain_hash"), "as_sent.*"
    )


def _aggregate_prices(transfer_df: DataFrame) -> DataFrame:
    grouped = keyed_transfer(transfer_df).groupBy(*MATCH_KEY)
    return grouped.agg(
        F.max("event_ts").alias("event_ts"), F.sum("cpm_usd").alias("cpm_usd")
    ).selectExpr(
        f"xxhash64({', '.join(MATCH_KEY)}) AS key_hash",
        "session_key AS session_id",
        "line_item AS line_item_id",
        "event_ts",
        "cpm_usd",
    )


def restate_gam_revenue(
    sources: Warehouse, target: Warehouse, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Reprice the ledger rows for the GAM events matched by each data transfer batch, regardless of event date.

    Only the affected rows' events and prices are shuffled, and only their hours are rewritten. Rows are selected
    by hash; a collision is harmless because the extra row is repriced from its own events. If a batch has too many
    hashes to broadcast, every row with an actual is repriced, since filtering would shuffle all events again.
    """

    def process_batch(transfer_df: DataFrame, batch_id: int) -> None:
        dates = prices_table.put_batch(_aggregate_prices(transfer_df), batch_id)
        if not dates:
            return
        index_table = _refresh_derived_table(
            sources, target, GAM_INDEX, _build_event_index
        )
        batch_prices_df = prices_table.read(dates).filter(col(BATCH_ID) == batch_id)
        event_keys_df = index_table.read().select(
            "key_hash", "grain_hash", "event_ts", "event"
        )
        matched_df, _ = split_by_batch_keys(
            event_keys_df, batch_prices_df, ["key_hash"]
        )
        if partitions := index_table.slots_of(matched_df):
            events_df, _ = split_by_batch_keys(
                index_table.read(partitions), matched_df, ["grain_hash"]
            )
            actuals_df, _ = split_by_batch_keys(
                prices_table.read(), events_df, ["key_hash"]
            )
            restatement = gam_restatement(
                events_df, sources.read_valid(MAPPING), actuals_df, matched_only=True
            )
            ledger = target.open(LEDGER)
            commit_restatement(
                ledger, restatement, ledger.slots_of(with_grain(events_df))
            )

    prices_table = target.open(GAM_PRICE_TOTALS)
    return start(
        "gam_actuals", pace.read(sources, GAM_TRANSFER), process_batch, target, pace
    )


def restate_partner_revenue(
    sources: Warehouse, target: Warehouse, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Reallocate a cell's reported revenue over the hours it served ads when a report, slice or credit arrives for it."""

    def process_batch(reports_df: DataFrame, batch_id: int) -> None:
        dates = arrivals_table.put_batch(reports_df, batch_id)
        if not dates:
            return
        batch_cells_df = report_slices(reports_df)
        ledger = target.open(LEDGER)
        payer_groups_df = _refresh_derived_table(
            sources, target, EVENT_PAYERS, event_payers
        ).read(dates)
        payers_df = materialize(
            semi_join_batch(
                with_cell(payer_groups_df, "event_date", "payer"),
                batch_cells_df,
                CELL_KEY,
            )
        )
        if partitions := ledger.slots_of(payers_df):
            totals_df = semi_join_batch(
                report_slices(arrivals_table.read(dates)), batch_cells_df, CELL_KEY
            )
            commit_restatement(
                ledger, partner_restatement(payers_df, totals_df), partitions
            )

    arrivals_table = target.open(arrivals_of(PARTNER_REPORTS))
    return start(
        "partner_reports",
        pace.read(sources, PARTNER_REPORTS),
        process_batch,
        target,
        pace,
    )


def load_daily_feeds(
    sources: Warehouse, target: Warehouse, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Replace a date's SSP or syndication rows whenever that feed delivers new data for the date.

    Both feeds run in one query so that the ledger has a single writer.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        dates_by_feed = {
            feed: table.put_batch(select_table_rows(batch_df, feed.source), batch_id)
            for feed, table in feed_tables.items()
        }
        if partitions := [
            p
            for feed, dates in dates_by_feed.items()
            for p in get_section_partitions(dates, feed.event, OTHER)
        ]:
            ledger = target.open(LEDGER)
            draft = edits.create_draft(ledger.read(partitions))
            for feed, dates in dates_by_feed.items():
                is_stale = (col("event") == feed.event) & ledger.on_dates(dates)
                draft = edits.replace_where(
                    draft,
                    feed.step,
                    is_stale,
                    feed.ledger_rows(feed_tables[feed].read(dates)),
                )
            commit(
                ledger,
                snapshot_revenue(draft),
                partitions,
                [feed.step for feed in dates_by_feed],
            )

    feed_tables = {feed: target.open(arrivals_of(feed.source)) for feed in DAILY_FEEDS}
    feeds_df = pace.read_together(sources, [feed.source for feed in DAILY_FEEDS])
    return start("daily_feeds", feeds_df, process_batch, target, pace)
