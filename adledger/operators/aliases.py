"""Resolve names in partner reports to the canonical spellings used in events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit

from adledger.functions.money import money_sum
from adledger.operators.joins import lookup
from adledger.sources.scratch import materialize

# Maps each report name column to the event column that holds its canonical values.
EVENT_COLUMNS = {"partner_name": "paying_entity", "property_code": "organization_id"}

# Normalize a name by lowercasing it and keeping only letters and decimal digits.
NORMALIZED_NAME_EXPR = r"nullif(regexp_replace(lower(name), r'[^\p{L}\p{Nd}]', ''), '')"


def report_aliases(reports: DataFrame, events: DataFrame) -> DataFrame:
    """Return each `column_name` and `name` to remap, with its `resolved_name`, `report_rows` and `revenue`.

    Names found in the events are unchanged. Others map to the most frequent spelling in the events with the same
    normalized form, with ties broken in ascending order. Names without a match are also unchanged.
    """
    keys = ["column_name", "name"]
    event_names = events.select(
        [col(source).alias(column) for column, source in EVENT_COLUMNS.items()]
    )
    name_counts = materialize(
        event_names.unpivot([], list(EVENT_COLUMNS), *keys).groupBy(*keys).count()
    )
    canonical_names = name_counts.groupBy(
        "column_name", expr(f"{NORMALIZED_NAME_EXPR} AS form")
    ).agg(expr("min(struct(-count, name)).name AS resolved_name"))
    reports_by_name = reports.unpivot(
        "revenue_usd", list(EVENT_COLUMNS), *keys
    ).groupBy(*keys)
    totals = reports_by_name.agg(
        count("*").alias("report_rows"), money_sum("revenue_usd").alias("revenue")
    )
    return lookup(
        totals.join(name_counts, keys, "left_anti"),
        canonical_names,
        {"column_name": "column_name", "form": NORMALIZED_NAME_EXPR},
        "inner",
    )


def resolve_names(reports: DataFrame, aliases: DataFrame) -> DataFrame:
    """Apply the mappings from `report_aliases` to the reports and flag changed rows as `renamed`."""
    reports = reports.withColumn("renamed", lit(False))
    for column in EVENT_COLUMNS:
        column_aliases = aliases.filter(col("column_name") == column).select(
            "name", "resolved_name"
        )
        updates = {
            column: coalesce("resolved_name", column),
            "renamed": expr("renamed OR resolved_name IS NOT NULL"),
        }
        reports = (
            lookup(reports, column_aliases, {"name": column})
            .withColumns(updates)
            .drop("resolved_name")
        )
    return reports
