"""Run the full pipeline as a single stream that maintains a reconciled ledger from five feeds arriving in any order.

Each micro-batch is first persisted to the received tables. The ledger partitions it can affect are then rebuilt from
those tables alone. The existing ledger is never an input, so no feed can undo another feed's updates, the result
is independent of arrival order, and replays are idempotent.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, when
from pyspark.sql.streaming import StreamingQuery

from adledger.functions.events import is_gam, is_partner_impression, session_key
from adledger.operators.feeds import DAILY_FEEDS
from adledger.operators.gam import MATCH_KEY, MatchWindow, keyed_transfer
from adledger.operators.joins import semi_join_batch, split_by_batch_keys
from adledger.operators.partners import payer_groups, report_slices, with_cell
from adledger.operators.reconcile import reconciled_rollup
from adledger.operators.rollup import strip_url_paths
from adledger.periods import LOOKBACK_DAYS, expand_dates
from adledger.session import run_concurrently
from adledger.sources.frames import union_all
from adledger.sources.schemas import (
    AD_EVENTS,
    BATCH_ID,
    FACT_TABLES,
    GAM_TRANSFER,
    LEDGER,
    MAPPING,
    PARTNER_REPORTS,
    TableSpec,
    optional,
)
from adledger.sources.scratch import sorted_into_files
from adledger.sources.sections import (
    EVENT_SECTION,
    Scope,
    SectionPartition,
    get_scope_dates,
    get_section_partitions,
)
from adledger.sources.table import Table
from adledger.sources.warehouse import Warehouse
from adledger.streaming.runner import AVAILABLE_NOW, Pace, select_table_rows, start

# Stored events are filtered by partition and network, never by timestamp, so a timestamp sort is unnecessary.
_STORED_EVENTS = replace(AD_EVENTS, section=EVENT_SECTION, sorted_by=("network",))
RECEIVED = {
    spec: (_STORED_EVENTS if spec is AD_EVENTS else spec).by_batch(
        f"{spec.name}_received"
    )
    for spec in FACT_TABLES
}
# Rollup of partner impressions at their estimated revenue, used to compute each date's allocation shares.
PAYER_GROUPS = LEDGER.extended("payer_groups", optional("payer"))

# A late event can change its row's payer, and therefore the allocation of any partner with the same property and geo.
MARKET = ("report_date", "property_code", "geo")


def keep_ledger_reconciled(
    sources: Warehouse, target: Warehouse, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Start the stream that maintains the ledger from the five feeds.

    A GAM event matches transfer rows from its own date and the following three days.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        mapping_df = sources.read_valid(MAPPING)
        batch = _Batch(
            batch_id, received_tables, _store_batch(batch_df, batch_id, received_tables)
        )
        ledger = target.open(LEDGER)
        payers = target.open(PAYER_GROUPS)
        event_partitions = batch.scopes[AD_EVENTS]
        if event_partitions:
            payer_groups_df = payer_groups(
                received_tables[AD_EVENTS].read(event_partitions), mapping_df
            )
            payers.replace(
                payers.gathered(payer_groups_df, event_partitions), event_partitions
            )

        feed_partitions = [
            p
            for feed in DAILY_FEEDS
            for p in get_section_partitions(batch.scopes[feed.source], feed.event)
        ]
        if partitions := sorted(
            {
                *event_partitions,
                *batch.repriced_slots(),
                *batch.reshared_slots(payers),
                *feed_partitions,
            }
        ):
            ledger_df = _build_ledger_rows(
                batch, payers, mapping_df, partitions
            ).filter(ledger.within(partitions))
            ledger.replace(ledger.gathered(ledger_df, partitions), partitions)

    target.open(LEDGER)
    received_tables = {
        spec: target.open(received_spec) for spec, received_spec in RECEIVED.items()
    }
    return start(
        "reconciled_ledger",
        pace.read_together(sources, FACT_TABLES),
        process_batch,
        target,
        pace,
    )


def _store_batch(
    batch_df: DataFrame, batch_id: int, received_tables: Mapping[TableSpec, Table]
) -> dict[TableSpec, Scope]:
    """Write a micro-batch to each feed's received table and return the partitions or dates written per feed.

    URL paths are stripped from the events. Every scan of a micro-batch decodes all columns of all feeds, regardless
    of the projection. The external feeds, which are small relative to the events, are therefore staged in a single
    scan and written from the staged copy.
    """
    spark = batch_df.sparkSession
    external_specs = [spec for spec in received_tables if spec is not AD_EVENTS]

    def store_events() -> list[Scope]:
        return [
            received_tables[AD_EVENTS].put_batch(
                strip_url_paths(select_table_rows(batch_df, AD_EVENTS)), batch_id
            )
        ]

    def store_external_feeds() -> list[Scope]:
        external_df = batch_df.filter(isnull(AD_EVENTS.name)).drop(AD_EVENTS.name)
        feed_index = coalesce(
            *(
                when(isnotnull(spec.name), index)
                for index, spec in enumerate(external_specs)
            )
        )
        with sorted_into_files(external_df, feed_index) as staged_df:
            write_tasks = [
                partial(
                    received_tables[spec].put_batch,
                    select_table_rows(staged_df, spec),
                    batch_id,
                )
                for spec in external_specs
            ]
            return run_concurrently(spark, write_tasks)

    event_scopes, external_scopes = run_concurrently(
        spark, [store_events, store_external_feeds]
    )
    return dict(zip([AD_EVENTS, *external_specs], event_scopes + external_scopes))


@dataclass(frozen=True)
class _Batch:
    """A persisted micro-batch, with each feed's received table and the partitions or dates the batch wrote to."""

    number: int
    received: Mapping[TableSpec, Table]
    scopes: Mapping[TableSpec, Scope]

    def rows(self, feed: TableSpec) -> DataFrame:
        return (
            self.received[feed]
            .read(self.scopes[feed])
            .filter(col(BATCH_ID) == self.number)
        )

    def repriced_slots(self) -> list[SectionPartition]:
        """Return the partitions containing earlier GAM events that this batch's transfer rows may match."""
        if not (self.number and self.scopes[GAM_TRANSFER]):
            return []
        events_table = self.received[AD_EVENTS]
        lookback_df = events_table.read(
            expand_dates(self.scopes[GAM_TRANSFER], before=LOOKBACK_DAYS, after=0)
        )
        impressions_df = lookback_df.filter(is_gam()).select(
            "event_ts", "event", session_key(), "line_item"
        )
        return events_table.slots_of(
            semi_join_batch(
                impressions_df, keyed_transfer(self.rows(GAM_TRANSFER)), MATCH_KEY
            )
        )

    def reshared_slots(self, payers: Table) -> list[SectionPartition]:
        """Return the partitions of earlier partner rows whose allocation this batch's reports or impressions may change."""
        reports_table = self.received[PARTNER_REPORTS]
        dates = _get_report_dates(
            reports_table, [*self.scopes[AD_EVENTS], *self.scopes[PARTNER_REPORTS]]
        )
        if not (self.number and dates):
            return []
        impressions_df = with_cell(
            self.rows(AD_EVENTS).filter(is_partner_impression()),
            "to_date(event_ts)",
            "NULL",
        )
        changed_keys_df = impressions_df.select(*MARKET).union(
            report_slices(self.rows(PARTNER_REPORTS)).select(*MARKET)
        )
        affected_reports_df = semi_join_batch(
            report_slices(reports_table.read(dates)), changed_keys_df, MARKET
        )
        return payers.slots_of(
            semi_join_batch(
                with_cell(payers.read(dates), "event_date", "payer"),
                affected_reports_df,
                MARKET,
            )
        )


def _get_report_dates(reports_table: Table, scope: Scope) -> list[date]:
    return sorted(set(get_scope_dates(scope)) & set(reports_table.partition_dates()))


def _build_ledger_rows(
    batch: _Batch, payers: Table, mapping_df: DataFrame, partitions: Scope
) -> DataFrame:
    """Build the reconciled rows for the given partitions. The result may include other rows from the same dates."""
    received_tables = batch.received
    dates = get_scope_dates(partitions)
    events_df = received_tables[AD_EVENTS].read(partitions)
    actuals_df = keyed_transfer(
        received_tables[GAM_TRANSFER].read(
            expand_dates(dates, before=0, after=LOOKBACK_DAYS)
        )
    )
    # The first batch builds every partition, so there are no actuals from other partitions to filter out.
    if batch.number:
        actuals_df, _ = split_by_batch_keys(
            actuals_df,
            events_df.filter(is_gam()).select(session_key(), "line_item"),
            MATCH_KEY,
        )
    hourly_df = reconciled_rollup(
        events_df,
        mapping_df,
        actuals_df.drop(*MATCH_KEY),
        received_tables[PARTNER_REPORTS].read(dates),
        window=MatchWindow(),
        payers=payers.read(
            [*partitions, *_get_report_dates(received_tables[PARTNER_REPORTS], dates)]
        ),
    )
    daily_dfs = [
        feed.ledger_rows(received_tables[feed.source].read(dates))
        for feed in DAILY_FEEDS
    ]
    return union_all([hourly_df.select(LEDGER.columns), *daily_dfs])
