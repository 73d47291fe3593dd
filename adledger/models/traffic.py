"""Score sessions for bot-like behavior to identify revenue that buyers are likely to withhold or claw back.

No labeled data is available, so each signal uses fixed thresholds based on plausible human behavior. Unlike
thresholds derived from the data, these remain valid when bots make up a large share of the traffic.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr

from adledger.functions.events import is_page_view, is_impression
from adledger.functions.money import MONEY, revenue_at
from adledger.functions.times import time_bucket
from adledger.operators.sessions import (
    SESSION_KEY_COLUMNS,
    gam_adjustments_by_session,
    filter_session_events,
)

# Sent by trackers when the session ID is missing. Many users share these IDs, so they are excluded from scoring.
PLACEHOLDER_IDS = ("undefined", "null", "none", "unknown", "0")
SUSPECT_SCORE = 0.5


@dataclass(frozen=True)
class Signal:
    """A SQL session metric, scored linearly from 0 at `human` to `weight` at `robot` and clamped to that range."""

    measure: str
    human: float
    robot: float
    weight: float

    @property
    def strength(self) -> str:
        normalized = (
            f"(double({self.measure}) - {self.human}) / ({self.robot - self.human})"
        )
        return f"least(greatest({normalized}, 0D), 1D)"


# The added constants are pseudocounts that smooth the ratios, so short sessions cannot produce extreme values.
SIGNALS = {
    "volume": Signal("event_count", human=60, robot=200, weight=0.25),
    "pace": Signal(
        "event_count / (active_minutes + 1)", human=15, robot=35, weight=0.3
    ),
    "no_reading": Signal(
        "(duration_seconds + 120) / (page_views + 2)", human=25, robot=10, weight=0.25
    ),
    "unconfirmed": Signal(
        "(unconfirmed_impressions + 1) / (gam_impressions + 8)", 0.25, 0.5, weight=0.2
    ),
}


def session_behavior(events: DataFrame, transfer: DataFrame) -> DataFrame:
    """Compute per-session activity metrics, revenue and the count of GAM impressions unconfirmed by the ad server."""
    activity = (
        filter_session_events(events)
        .groupBy(*SESSION_KEY_COLUMNS)
        .agg(
            F.min("event_ts").alias("first_ts"),
            expr("bigint(max(event_ts) - min(event_ts)) AS duration_seconds"),
            count_distinct(time_bucket(col("event_ts"), timedelta(minutes=1))).alias(
                "active_minutes"
            ),
            count("*").alias("event_count"),
            count_if(is_page_view()).alias("page_views"),
            count_if(is_impression()).alias("impressions"),
            revenue_at("cpm", is_impression()).alias("estimate"),
        )
    )
    return activity.join(
        gam_adjustments_by_session(events, transfer), list(SESSION_KEY_COLUMNS), "left"
    ).selectExpr(
        *activity.drop("estimate").columns,
        "coalesce(gam_impressions, 0) AS gam_impressions",
        "coalesce(gam_impressions - confirmed_impressions, 0) AS unconfirmed_impressions",
        f"CAST(estimate + coalesce(adjustment, 0) AS {MONEY}) AS revenue",
    )


def score_sessions(session_metrics: DataFrame) -> DataFrame:
    """Add `robot_score` (0 to 1), the triggered `signals`, `verdict` and `revenue_at_risk`."""
    is_shared_id = f"session_key IN {PLACEHOLDER_IDS}"
    score = " + ".join(
        f"{signal.weight} * {signal.strength}" for signal in SIGNALS.values()
    )
    triggered_signals = ", ".join(
        f"if({signal.strength} >= 0.5, '{name}', NULL)"
        for name, signal in SIGNALS.items()
    )
    verdict = f"CASE WHEN {is_shared_id} THEN 'shared_id' WHEN robot_score >= {SUSPECT_SCORE} THEN 'suspect' ELSE 'ok' END"
    return (
        session_metrics.selectExpr(
            "*",
            f"if({is_shared_id}, 0D, round({score}, 6)) AS robot_score",
            f"if({is_shared_id}, '', concat_ws(',', {triggered_signals})) AS signals",
        )
        .selectExpr("*", f"{verdict} AS verdict")
        .selectExpr(
            "*",
            "if(verdict = 'suspect' AND revenue > 0, revenue, 0) AS revenue_at_risk",
        )
    )
