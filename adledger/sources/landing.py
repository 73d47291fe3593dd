"""Parse raw records into typed rows. Each record has its target table in `feed` and its data in a JSON `payload`.

Invalid records never raise an error. They are tagged with the first `reason` that applies:

    unknown_feed      the feed is not one of the source tables
    malformed         the payload is not exactly one complete JSON object
    missing_required  a required column is null, or is absent and has no default
    bad_time          a date or timestamp is invalid or not in the expected format
    bad_number        a count, price or amount is not a valid number for its type
    duplicate_key     the key exists in the target table or in a valid record with a lower ID
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    json_object_keys,
    map_entries,
    map_values,
    regexp_replace,
    when,
    zip_with,
)
from pyspark.sql.types import DataType, StructField

from adledger.operators.joins import lookup
from adledger.sources.frames import defaults_to_zero
from adledger.sources.schemas import COUNT, CPM, DATE, TEXT, TIME, USD, TableSpec

# Accepted formats: YYYY-MM-DD, YYYY-MM-DD HH:MM:SS, and decimal numbers with an optional exponent.
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP_PATTERN = DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}"
NUMBER_PATTERN = "[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]{1,3})?"

REJECTION_REASON_BY_TYPE = {
    DATE: "bad_time",
    TIME: "bad_time",
    COUNT: "bad_number",
    CPM: "bad_number",
    USD: "bad_number",
}
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
END_SENTINEL = "end_of_record"
STRING_MAP_TYPE = "map<string,string>"

# In valid JSON, these match a number with an exponent or beyond double precision, and text through the next unquoted number.
LONG_NUMBER_PATTERN = r":\s*-?([0-9.]+[eE]|[0-9.]{16})"
UNQUOTED_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'
)


def payload_fields(spec: TableSpec) -> list[StructField]:
    """Return the fields expected in a payload. `received_at` comes from the record instead."""
    return [field for field in spec.fields if field.name != "received_at"]


def deduplicate_records(records_df: DataFrame) -> DataFrame:
    """Deduplicate on `record_id`, which stays the same when a record is redelivered."""
    return records_df.dropDuplicates(["record_id"])


def parse_payloads(records_df: DataFrame) -> DataFrame:
    """Parse the payload into a string map, `fields`, which is null unless the payload is exactly one JSON object.

    Duplicate keys keep their last value. Spark's parser stops after one value, so the payload is wrapped in
    an array ending in a sentinel to detect trailing content. The parser also skips unreadable values,
    so `json_object_keys` is used to catch those.
    """
    wrapped_payload = F.expr(
        f"""concat('[', payload, ',{{"{END_SENTINEL}":', record_id, '}}]')"""
    )
    parts = from_json(wrapped_payload, f"array<{STRING_MAP_TYPE}>", STRICT_JSON_OPTIONS)
    parsed_df = records_df.withColumns(
        {"parts": parts, "keys": json_object_keys("payload")}
    )
    is_well_formed = F.expr(
        f"keys IS NOT NULL AND size(parts) = 2 AND get(parts, 1).{END_SENTINEL} = string(record_id)"
    )

    # Unquoted numbers are parsed as doubles. Where that could lose precision, quote them and parse again.
    payload_map = get("parts", 0)
    quoted_map = from_json(
        regexp_replace("payload", UNQUOTED_NUMBER_PATTERN, '$1"$2"'), STRING_MAP_TYPE
    )
    exact_entries = zip_with(
        map_entries(payload_map),
        map_values(quoted_map),
        lambda entry, exact_value: when(
            entry["value"].rlike(r"^[\[{]"), entry
        ).otherwise(entry.withField("value", exact_value)),
    )
    entries = when(col("payload").rlike(LONG_NUMBER_PATTERN), exact_entries).otherwise(
        map_entries(payload_map)
    )
    entries_df = parsed_df.select(
        *records_df.columns, "keys", when(is_well_formed, entries).alias("entries")
    )
    last_per_key_sql = "filter(entries, (entry, index) -> NOT array_contains(slice(keys, index + 2, size(keys)), entry.key))"
    deduplicated_sql = (
        f"if(size(array_distinct(keys)) = size(keys), entries, {last_per_key_sql})"
    )
    return entries_df.selectExpr(
        *records_df.columns, f"map_from_entries({deduplicated_sql}) AS fields"
    )


def _with_declared_fields(
    records_df: DataFrame, specs: Sequence[TableSpec]
) -> DataFrame:
    """Add `fields` as a struct of strings. Required numeric fields default to '0' only if their key is absent."""

    def build_field_sql(field: StructField) -> str:
        value_sql = f"fields['{field.name}']"
        return (
            f"if(map_contains_key(fields, '{field.name}'), {value_sql}, '0')"
            if defaults_to_zero(field)
            else value_sql
        )

    field_exprs = {
        field.name: build_field_sql(field)
        for spec in specs
        for field in payload_fields(spec)
    }
    struct_fields_sql = ", ".join(
        f"{expr} AS {name}" for name, expr in field_exprs.items()
    )
    return parse_payloads(records_df).withColumn(
        "fields", F.expr(f"if(fields IS NULL, NULL, struct({struct_fields_sql}))")
    )


def _try_cast_sql(value_sql: str, data_type: DataType) -> str:
    """Build SQL that casts a string expression to `data_type`, returning null for invalid values."""
    if data_type == TEXT:
        return value_sql
    pattern = {DATE: DATE_PATTERN, TIME: TIMESTAMP_PATTERN}.get(
        data_type, NUMBER_PATTERN
    )
    cast_sql = f"try_cast({value_sql} AS {data_type.simpleString()})"
    if data_type == COUNT:
        decimal_sql = f"try_cast({value_sql} AS DECIMAL(38,18))"
        cast_sql = f"if({decimal_sql} % 1 = 0, try_cast({decimal_sql} AS BIGINT), NULL)"
    return f"if({value_sql} RLIKE r'^{pattern}\\z', {cast_sql}, NULL)"


def _rejection_reason_sql(spec: TableSpec) -> str:
    """Build SQL that returns the first schema violation in well-formed `fields`, or null if there is none."""
    required_fields = [field for field in payload_fields(spec) if not field.nullable]
    cases = [
        f"WHEN {' OR '.join(f'fields.{field.name} IS NULL' for field in required_fields)} THEN 'missing_required'"
    ]
    for data_type, reason in REJECTION_REASON_BY_TYPE.items():
        fields_sql = ", ".join(
            f"fields.{field.name}"
            for field in required_fields
            if field.dataType == data_type
        )
        if fields_sql:
            cases.append(
                f"WHEN exists(array({fields_sql}), text -> {_try_cast_sql('text', data_type)} IS NULL) THEN '{reason}'"
            )
    return f"CASE {' '.join(cases)} END"


def is_feed_of(specs: Sequence[TableSpec]) -> Column:
    return col("feed").isin([spec.name for spec in specs])


def validate_records(records_df: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Deduplicate and validate records, adding string `fields` and a rejection `reason` that is null if valid."""
    cases = " ".join(
        f"WHEN '{spec.name}' THEN if(fields IS NULL, 'malformed', {_rejection_reason_sql(spec)})"
        for spec in specs
    )
    parsed_df = _with_declared_fields(deduplicate_records(records_df), specs)
    return parsed_df.withColumn(
        "reason", F.expr(f"CASE feed {cases} ELSE 'unknown_feed' END")
    )


def reject_duplicate_keys(
    validated_df: DataFrame, spec: TableSpec, existing_df: DataFrame | None = None
) -> DataFrame:
    """Accept at most one of a table's valid records per key and mark the rest as `duplicate_key`.

    A row in `existing_df` takes precedence, so only its source `record_id`, if any, stays valid. For new keys,
    the record with the lowest ID is accepted.
    """
    is_candidate = f"feed <=> '{spec.name}' AND reason IS NULL"
    join_keys = {name: f"fields.{name}" for name in spec.key}
    candidates_df = validated_df.filter(is_candidate)
    keys_df = candidates_df.selectExpr(
        *(f"{expr} AS {name}" for name, expr in join_keys.items()),
        "1 AS turn",
        "record_id",
    )
    if existing_df is not None:
        keys_df = keys_df.unionByName(
            existing_df.selectExpr(*spec.key, "0 AS turn", "record_id")
        )
    first_per_key_df = keys_df.groupBy(*spec.key).agg(
        F.expr("min(struct(turn, record_id)).record_id AS holder")
    )
    flagged_df = lookup(candidates_df, first_per_key_df, join_keys).withColumn(
        "reason", F.expr("if(record_id <=> holder, NULL, 'duplicate_key')")
    )
    return validated_df.filter(f"NOT ({is_candidate})").unionByName(
        flagged_df.drop("holder")
    )


def accepted_rows(validated_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one table's valid records as typed rows, with `record_id` and `received_at`."""
    cast_exprs = [
        f"{_try_cast_sql(f'fields.{field.name}', field.dataType)} AS {field.name}"
        for field in payload_fields(spec)
    ]
    valid_df = validated_df.filter(f"feed = '{spec.name}' AND reason IS NULL")
    return valid_df.selectExpr("record_id", *cast_exprs, "received_at")


def rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return rejected records with their original payloads so they can be fixed and resent."""
    return validated_df.filter("reason IS NOT NULL").select(
        "record_id", "feed", "payload", "received_at", "reason"
    )
