"""Streaming join of impressions to their actual prices, emitting each match once both sides have arrived."""

from __future__ import annotations

import math
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, isnull
from pyspark.sql.streaming import StreamingQuery

from adledger.functions.events import is_gam, session_key
from adledger.functions.times import interval_lit
from adledger.operators.gam import MATCH_KEY, keyed_transfer
from adledger.operators.joins import split_by_batch_keys
from adledger.operators.matching import join_within_tolerance
from adledger.periods import HOUR
from adledger.sources.frames import union_all
from adledger.sources.schemas import (
    AD_EVENTS,
    BATCH_ID,
    COUNT,
    CPM,
    GAM_TRANSFER,
    TIME,
    USD,
    TableSpec,
    optional,
    required,
)
from adledger.sources.sections import hour_section
from adledger.sources.warehouse import Warehouse
from adledger.streaming.runner import AVAILABLE_NOW, Pace, start

TOLERANCE = timedelta(minutes=10)

# All rows received so far from both sides of the join. Only impressions have an organization_id.
MATCH_INPUTS = TableSpec(
    "gam_match_inputs",
    (
        required("session_key"),
        required("line_item"),
        optional("organization_id"),
        required("event_ts", TIME),
        required("cpm", CPM),
        required(BATCH_ID, COUNT),
    ),
    dated_by="event_ts",
    section=hour_section("hour(event_ts)"),
)
MATCHES = replace(MATCH_INPUTS, section=None).extended(
    "gam_matches",
    required("actual_ts", TIME),
    required("actual_cpm", CPM),
    required("adjustment", USD),
)


def match_actuals(
    sources: Warehouse,
    target: Warehouse,
    pace: Pace = AVAILABLE_NOW,
    tolerance: timedelta = TOLERANCE,
) -> StreamingQuery:
    """Join each GAM event to all transfer rows with the same key within `tolerance`, and append to `MATCHES`.

    A match is written by the micro-batch that delivers its second row, so it appears once in either arrival order.
    Rows from earlier batches are read only for the hours within `tolerance` of a row in the current batch.
    """

    def join_impressions_to_actuals(
        left_df: DataFrame, right_df: DataFrame
    ) -> DataFrame:
        is_actual = isnull("organization_id")
        return join_within_tolerance(
            left_df.filter(~is_actual), right_df.filter(is_actual), tolerance
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = inputs_table.read(inputs_table.put_batch(batch_df, batch_id)).filter(
            f"{BATCH_ID} = {batch_id}"
        )
        match_dfs = [join_impressions_to_actuals(new_df, new_df)]
        if batch_id > 0:
            candidates_df = inputs_table.read(
                inputs_table.slots_of(
                    new_df.select(explode(window_timestamps).alias("event_ts"))
                )
            )
            existing_df, _ = split_by_batch_keys(
                candidates_df.filter(f"{BATCH_ID} < {batch_id}"), new_df, MATCH_KEY
            )
            match_dfs += [
                join_impressions_to_actuals(new_df, existing_df),
                join_impressions_to_actuals(existing_df, new_df),
            ]
        matches_table.put_batch(union_all(match_dfs), batch_id)

    # Timestamps at most an hour apart that cover a row's tolerance window.
    offsets = [
        min(step * HOUR - tolerance, tolerance)
        for step in range(math.ceil(2 * tolerance / HOUR) + 1)
    ]
    window_timestamps = array(
        *(col("event_ts") + interval_lit(offset) for offset in offsets)
    )
    inputs_table = target.open(MATCH_INPUTS)
    matches_table = target.open(MATCHES)
    events_df = (
        pace.read(sources, AD_EVENTS)
        .filter(is_gam())
        .dropna(subset=["sessionid", "line_item"])
    )
    input_streams = [
        events_df.select(
            session_key(), "line_item", "organization_id", "event_ts", "cpm"
        ),
        keyed_transfer(pace.read(sources, GAM_TRANSFER)).selectExpr(
            *MATCH_KEY, "event_ts", "cpm_usd AS cpm"
        ),
    ]
    return start("gam_match", union_all(input_streams), process_batch, target, pace)
