"""Constraint checks for stored tables and schema drift detection for raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, isnull

from adledger.quality.feeds import Feeds
from adledger.sources import landing
from adledger.sources.frames import union_all, count_violations
from adledger.sources.schemas import SOURCE_TABLES, TableSpec
from adledger.sources.scratch import materialize

RULE_KEY_COLUMNS = ("table_name", "rule_name", "column_name")


def constraint_results(tables: Feeds) -> DataFrame:
    """Return the violation count for each declared constraint. Any violation prevents a run from starting."""

    def build_rules(spec: TableSpec, df: DataFrame) -> DataFrame:
        rules = [("not_null", column) for column in spec.required_columns]
        rules += [("unique", ", ".join(spec.key))] if spec.key else []
        rules_sql = ", ".join(
            f"struct('{spec.name}', '{rule}', '{column}')" for rule, column in rules
        )
        count_df = df.selectExpr("count(*) AS checked_rows")
        return count_df.selectExpr(
            f"inline(array({rules_sql})) AS ({', '.join(RULE_KEY_COLUMNS)})",
            "checked_rows",
        )

    constraints = union_all(build_rules(spec, df) for spec, df in tables.items())
    results = constraints.join(
        count_violations(list(tables.items())), list(RULE_KEY_COLUMNS), "left"
    ).fillna(0, "violations")
    return results.withColumn("passed", col("violations") == 0)


def schema_drift(records: DataFrame) -> DataFrame:
    """Count the records in which each declared or observed payload field is present, null or missing."""
    declared_fields_sql = ", ".join(
        f"'{spec.name}', array({', '.join(repr(field.name) for field in landing.payload_fields(spec))})"
        for spec in SOURCE_TABLES
    )
    # Explode each record into its observed fields and its declared fields, so a declared field's `expected`
    # count equals its feed's record count.
    explode_fields_sql = f"""inline(concat(
        transform(map_entries(fields), entry -> (entry.key AS field_name, true AS seen, entry.value AS value)),
        transform(map({declared_fields_sql})[feed], name -> (name AS field_name, false AS seen, '' AS value))))"""
    source_records = landing.deduplicate_records(
        records.filter(landing.is_feed_of(SOURCE_TABLES))
    )
    parsed = landing.parse_payloads(source_records)
    field_counts = materialize(
        parsed.selectExpr("feed", explode_fields_sql)
        .groupBy("feed", "field_name")
        .agg(
            count_if("seen").alias("present_records"),
            count_if(isnull("value")).alias("null_records"),
            count_if(~col("seen")).alias("expected"),
        )
    )
    records_per_feed = field_counts.groupBy("feed").agg(
        F.max("expected").alias("records")
    )
    return field_counts.join(broadcast(records_per_feed), "feed").selectExpr(
        "feed",
        "field_name",
        "expected > 0 AS declared",
        "present_records",
        "null_records",
        "records - present_records AS absent_records",
    )
