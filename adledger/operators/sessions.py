"""Browsing sessions. A session belongs to one organization, and its ID is case-insensitive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from adledger.functions.events import is_impression, session_key
from adledger.functions.money import revenue_at
from adledger.functions.text import is_non_empty
from adledger.operators.gam import price_gam_events

SESSION_KEY_COLUMNS = ("organization_id", "session_key")


def filter_session_events(events: DataFrame) -> DataFrame:
    """Keep events with a non-empty session ID and add `session_key`."""
    return events.filter(is_non_empty("sessionid")).select("*", session_key())


def gam_adjustments_by_session(events: DataFrame, transfer: DataFrame) -> DataFrame:
    """Count total and matched GAM impressions per session and compute the revenue `adjustment` at mean actual CPM."""
    return (
        filter_session_events(
            price_gam_events(events.filter(is_impression()), transfer, "mean")
        )
        .groupBy(*SESSION_KEY_COLUMNS)
        .agg(
            count("*").alias("gam_impressions"),
            count("actual_cpm").alias("confirmed_impressions"),
            revenue_at(expr("actual_cpm - cpm")).alias("adjustment"),
        )
    )
