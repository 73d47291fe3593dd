"""Test row builders. Each provides typical defaults, so a test overrides only the fields it cares about."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType

from adledger.sources.schemas import ALL_TABLES, DATE, TIME, TableSpec

EVENT_DATE = date(2024, 1, 15)
EVENT_TS = datetime(2024, 1, 15, 8, 30)


def event(**overrides) -> dict:
    defaults = {
        "event_ts": EVENT_TS,
        "event": "served",
        "organization_id": "org",
        "cpm": 1,
        "country": "XA",
    }
    return {**defaults, "received_at": overrides.get("event_ts", EVENT_TS), **overrides}


def gam_event(**overrides) -> dict:
    return event(
        **{"network": "GAM", "sessionid": "Abc", "line_item": "L1", **overrides}
    )


def partner_event(**overrides) -> dict:
    return event(**{"network": "HeaderBid", "paying_entity": "buyer", **overrides})


def actual(**overrides) -> dict:
    defaults = {
        "event_ts": EVENT_TS,
        "session_id": "abc",
        "line_item_id": "L1",
        "impressions": 1,
        "cpm_usd": 4,
    }
    return {**defaults, "received_at": EVENT_TS, **overrides}


def partner_report(**overrides) -> dict:
    defaults = {
        "report_date": EVENT_DATE,
        "partner_name": "buyer",
        "property_code": "org",
        "geo": "xa",
    }
    return {
        **defaults,
        "impressions": 1,
        "revenue_usd": 100,
        "received_at": EVENT_TS,
        **overrides,
    }


def ssp_row(**overrides) -> dict:
    defaults = {
        "report_date": EVENT_DATE,
        "publisher_id": "pub",
        "placement_type": "display",
        "site_type": "external",
    }
    return {
        **defaults,
        "impressions": 10,
        "revenue_usd": 5,
        "received_at": EVENT_TS,
        **overrides,
    }


def payment(**overrides) -> dict:
    defaults = {
        "transaction_date": EVENT_DATE,
        "partner_name": "portal",
        "content_property": "org",
        "article_count": 3,
    }
    return {
        **defaults,
        "flat_fee": 1,
        "revenue_share": 2,
        "total_revenue": 3,
        "received_at": EVENT_TS,
        **overrides,
    }


def mapping_row(line_item_id: str, advertiser: str) -> dict:
    return {"line_item_id": line_item_id, "advertiser": advertiser}


def mapping_update(
    update_id: int,
    line_item_id: str,
    advertiser: str | None,
    changed_at: datetime | str = EVENT_TS,
) -> dict:
    return {
        "update_id": update_id,
        "changed_at": changed_at,
        **mapping_row(line_item_id, advertiser),
    }


def ledger_row(**overrides) -> dict:
    defaults = {
        "event_date": EVENT_DATE,
        "rounded_hour": 8,
        "event": "served",
        "organization_id": "org",
        "country": "XA",
    }
    return {**defaults, "revenue": 1, "event_count": 1, **overrides}


def record(
    record_id: int,
    feed: str | None,
    payload: dict | str | None,
    received_at: datetime = EVENT_TS,
) -> dict:
    if isinstance(payload, dict):
        payload = json.dumps(
            {k: v for k, v in payload.items() if k != "received_at"}, default=str
        )
    return {
        "record_id": record_id,
        "feed": feed,
        "payload": payload,
        "received_at": received_at,
    }


def to_arrow(spec: TableSpec, rows: Sequence[dict]) -> pa.Table:
    """Convert rows to Arrow using the table's schema. Decimals may be numbers or strings; dates and timestamps may be ISO strings."""

    def coerce_value(value, data_type):
        if value is not None and isinstance(data_type, DecimalType):
            return Decimal(str(value))
        if isinstance(value, str) and data_type in (DATE, TIME):
            return (date if data_type == DATE else datetime).fromisoformat(value)
        return value

    records = [
        {
            field.name: coerce_value(row.get(field.name), field.dataType)
            for field in spec.fields
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spec.schema.toNullable()))


def create_df(spark: SparkSession, spec: TableSpec, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow(spec, rows), spec.schema.toNullable())


def write_tables(directory: Path, **tables: Sequence[dict]) -> Path:
    """Write each table as a single Parquet file. Tables that are not provided are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for spec in ALL_TABLES:
        pq.write_table(
            to_arrow(spec, tables.pop(spec.name, [])),
            directory / f"{spec.name}.parquet",
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return directory


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns, sorted with nulls first. Return scalars for a single column, otherwise tuples."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def list_data_files(directory: str | Path) -> set[str]:
    """Return the relative paths of the Parquet part files under a directory. File names are unique to each write."""
    return {
        str(path.relative_to(directory))
        for path in Path(directory).rglob("part-*.parquet")
    }


def get_file_sections(paths: set[str]) -> set[str]:
    """Return the `section` partition values of a table's file paths, as returned by `list_data_files`."""
    return {path.split("/")[1].removeprefix("section=") for path in paths}


def corrupt_files(directory: str | Path, pattern: str) -> dict[Path, bytes]:
    """Overwrite matching files with zeros so any job that reads them fails. Return their original contents."""
    original_contents = {
        file: file.read_bytes() for file in Path(directory).glob(pattern)
    }
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    return original_contents
