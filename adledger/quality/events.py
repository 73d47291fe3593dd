"""Data quality checks on raw events before they are loaded into the ledger."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnull,
    length,
    lit,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType

from adledger.functions.events import event_date
from adledger.functions.money import revenue_at, sum_where
from adledger.functions.text import is_non_empty
from adledger.functions.times import time_bucket
from adledger.operators.countries import with_standard_country
from adledger.operators.ordered import RunningAggregate, with_running_aggregates
from adledger.operators.rollup import with_advertiser
from adledger.periods import HOUR
from adledger.sources.frames import union_all
from adledger.sources.schemas import (
    AD_EVENTS,
    COUNT,
    COUNTRY_SPELLINGS,
    DATE,
    MAPPING,
    TEXT,
    USD,
    TableSpec,
    required,
)
from adledger.sources.scratch import materialize
from adledger.sources.warehouse import Warehouse
from adledger.vocabulary import EVENT_TYPES, SERVED

# SQL failure condition for each rule. `advertiser` and `standard_country` come from lookup tables.
RULES = {
    "unknown_event": f"event NOT IN {EVENT_TYPES}",
    "negative_cpm": "cpm < 0",
    "priced_non_impression": f"event != '{SERVED}' AND cpm != 0",
    "no_network": f"event = '{SERVED}' AND coalesce(network, '') = ''",
    "unmapped_line_item": "line_item != '' AND advertiser IS NULL",
    "url_with_scheme": "url RLIKE '(?i)^https?://'",
    "unknown_country": "standard_country IS NULL",
}
MAX_FAILURE_PERCENT = 1
CANDIDATE_WINDOWS = (1, 2, 4, 8, 24)

FAILING_EVENTS = replace(
    AD_EVENTS.extended("failing_events", required("broken_rules", ArrayType(TEXT))),
    sorted_by=(),
)
GATE_RESULTS = TableSpec(
    "quality_gate",
    (
        required("event_date", DATE),
        required("rule_name"),
        required("checked_rows", COUNT),
        required("failed_rows", COUNT),
        required("failed_revenue", USD),
        required("passed", BooleanType()),
    ),
    dated_by="event_date",
)


def failing_events(
    events: DataFrame, mapping: DataFrame, spellings: DataFrame
) -> DataFrame:
    """Return events that violate any rule, with the rule names in `broken_rules`."""
    enriched = with_standard_country(
        with_advertiser(events, mapping, scatter=("event_ts",)), spellings
    )
    violations_sql = ", ".join(
        f"if({condition}, '{rule}', NULL)" for rule, condition in RULES.items()
    )
    invalid_events = enriched.filter(" OR ".join(RULES.values()))
    return invalid_events.selectExpr(
        *events.columns, f"array_compact(array({violations_sql})) AS broken_rules"
    )


def gate_results(
    events: DataFrame, invalid_events: DataFrame, max_percent: int = MAX_FAILURE_PERCENT
) -> DataFrame:
    """Count checked and failed events per date and rule. A rule passes if at most `max_percent` percent fail."""
    checked_counts = (
        events.groupBy(event_date())
        .count()
        .select("event_date", explode(lit(list(RULES))).alias("rule_name"), "count")
    )
    failures = invalid_events.select(
        event_date(), explode("broken_rules").alias("rule_name"), "cpm"
    )
    return (
        union_all([checked_counts, failures])
        .groupBy("event_date", "rule_name")
        .agg(
            F.sum("count").alias("checked_rows"),
            count("cpm").alias("failed_rows"),
            revenue_at("cpm").alias("failed_revenue"),
        )
        .withColumn(
            "passed", col("failed_rows") * 100 <= col("checked_rows") * max_percent
        )
    )


def run_quality_gate(
    sources: Warehouse, target: Warehouse, dates: Collection[date] | None = None
) -> DataFrame:
    """Validate events for `dates` (default: all), write the failing events and results, and return the results."""
    events = sources.read(AD_EVENTS, dates)
    invalid_events = failing_events(
        events, sources.read(MAPPING), sources.read(COUNTRY_SPELLINGS)
    )
    stored_failures = target.store(FAILING_EVENTS, invalid_events, dates).read(dates)
    return target.store(
        GATE_RESULTS, gate_results(events, stored_failures), dates
    ).read(dates)


def column_profile(events: DataFrame) -> DataFrame:
    """Profile each string column per date: null, blank and exact distinct counts, maximum length and mode."""
    text_columns = [field.name for field in events.schema if field.dataType == TEXT]
    value_counts = (
        events.select(event_date(), *text_columns)
        .unpivot("event_date", text_columns, "column_name", "value")
        .groupBy("event_date", "column_name", "value")
        .count()
    )
    has_value = is_non_empty("value")
    most_frequent = F.min(when(has_value, expr("struct(-count AS rarity, value)")))
    return value_counts.groupBy("event_date", "column_name").agg(
        F.sum("count").alias("total_rows"),
        sum_where("count", isnull("value")).alias("null_rows"),
        sum_where("count", col("value") == "").alias("blank_rows"),
        count_if(has_value).alias("distinct_values"),
        coalesce(F.max(length("value")), lit(0)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        coalesce(-most_frequent["rarity"], lit(0)).alias("top_rows"),
    )


def late_event_loss(
    events: DataFrame, window_hours: Sequence[int] = CANDIDATE_WINDOWS
) -> DataFrame:
    """Summarize, per date, the late-arriving events that each candidate refresh window would miss.

    `midnight_events` arrive within the window but on a later date, so they require a window that spans midnight.
    """
    delay_hours = time_bucket(col("received_at"), HOUR) - time_bucket(
        col("event_ts"), HOUR
    )
    totals_by_delay = events.groupBy(
        event_date(),
        delay_hours.alias("hours_later"),
        expr("to_date(received_at) > to_date(event_ts) AS next_day"),
    ).agg(count("*").alias("events"), F.sum("cpm").alias("cpm"))
    is_missed = expr("hours_later >= window_hours")
    return (
        totals_by_delay.withColumn("window_hours", explode(lit(list(window_hours))))
        .groupBy("event_date", "window_hours")
        .agg(
            F.sum("events").alias("total_events"),
            sum_where("events", is_missed).alias("missed_events"),
            revenue_at("cpm", is_missed).alias("missed_revenue"),
            sum_where("events", ~is_missed & col("next_day")).alias("midnight_events"),
        )
    )


def unmapped_line_items(events: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return line items with no mapped advertiser, ranked by revenue (`priority` 1 is the highest)."""
    item_totals = (
        events.filter(is_non_empty("line_item"))
        .groupBy("line_item")
        .agg(
            count("*").alias("event_count"),
            count_distinct("organization_id").alias("organizations"),
            revenue_at("cpm").alias("revenue"),
            F.min("event_ts").alias("first_seen"),
            F.max("event_ts").alias("last_seen"),
        )
    )
    unmapped = materialize(
        with_advertiser(item_totals, mapping)
        .filter("advertiser IS NULL")
        .drop("advertiser")
    )
    ranked = with_running_aggregates(
        unmapped, [], ["-revenue", "line_item"], {"ahead": RunningAggregate("sum", "1")}
    )
    return ranked.selectExpr(*unmapped.columns, "ahead + 1 AS priority")
