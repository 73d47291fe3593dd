"""Declared schemas of the source tables and the ledger."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from adledger.sources.sections import LEDGER_SECTION, SECTION

TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
INT = IntegerType()
COUNT = LongType()
CPM = DecimalType(18, 6)
USD = DecimalType(28, 9)

BATCH_ID = "batch_id"


def required(name: str, data_type: DataType = TEXT) -> StructField:
    return StructField(name, data_type, nullable=False)


def optional(name: str, data_type: DataType = TEXT) -> StructField:
    return StructField(name, data_type, nullable=True)


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, constraints and storage layout.

    Attributes:
        dated_by: the date or timestamp column that determines the date partition.
        section: SQL expression for a row's section, if dates are subpartitioned.
        key: the columns that form the unique key.
        amount: the price or money column summed for control totals.
        sorted_by: the sort order within each file, which enables data skipping on these columns.
    """

    name: str
    fields: tuple[StructField, ...]
    dated_by: str | None = None
    section: str | None = None
    key: tuple[str, ...] = ()
    amount: str | None = None
    sorted_by: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return StructType(list(self.fields))

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required_columns(self) -> list[str]:
        return [field.name for field in self.fields if not field.nullable]

    @property
    def date_partition(self) -> str | None:
        """The date partition column: `dated_by` if it is a date, or `day` if it is a timestamp."""
        if self.dated_by is None:
            return None
        return self.dated_by if self.type_of(self.dated_by) == DATE else "day"

    @property
    def partitions(self) -> list[str]:
        date_columns = [self.date_partition] if self.dated_by else []
        return (
            date_columns
            + ([SECTION] if self.section else [])
            + ([BATCH_ID] if BATCH_ID in self.columns else [])
        )

    @property
    def stored_schema(self) -> StructType:
        """The on-disk schema, with partition columns last. Streaming reads must specify it explicitly."""
        fields_by_name = {
            field.name: field for field in (*self.fields, optional(SECTION))
        }
        data_fields = [
            field for field in self.fields if field.name not in self.partitions
        ]
        return StructType(
            data_fields
            + [
                fields_by_name.get(name, optional(name, DATE))
                for name in self.partitions
            ]
        )

    def type_of(self, column: str) -> DataType:
        return self.schema[column].dataType

    def extended(self, name: str, *fields: StructField) -> TableSpec:
        """Return a renamed spec with the same layout and additional columns."""
        return replace(self, name=name, fields=(*self.fields, *fields))

    def by_batch(self, name: str) -> TableSpec:
        """Return a spec also partitioned by batch ID, so a replayed micro-batch overwrites its own partitions."""
        return self.extended(name, required(BATCH_ID, COUNT))


AD_EVENTS = TableSpec(
    "ad_events",
    (
        required("event_ts", TIME),
        required("event"),
        required("organization_id"),
        optional("adunit"),
        optional("media_type"),
        optional("network"),
        required("cpm", CPM),
        optional("sessionid"),
        optional("url"),
        optional("line_item"),
        optional("ad_deal_type"),
        optional("demand_owner"),
        optional("paying_entity"),
        optional("country"),
        required("received_at", TIME),
    ),
    dated_by="event_ts",
    amount="cpm",
    sorted_by=("network", "event_ts"),
)

GAM_TRANSFER = TableSpec(
    "gam_data_transfer",
    (
        required("event_ts", TIME),
        required("session_id"),
        optional("ad_unit_id"),
        optional("line_item_id"),
        optional("country_name"),
        required("impressions", COUNT),
        required("cpm_usd", CPM),
        required("received_at", TIME),
    ),
    dated_by="event_ts",
    amount="cpm_usd",
)

PARTNER_REPORTS = TableSpec(
    "demand_partner_reports",
    (
        required("report_date", DATE),
        required("partner_name"),
        required("property_code"),
        optional("ad_unit"),
        optional("geo"),
        required("impressions", COUNT),
        required("revenue_usd", USD),
        required("received_at", TIME),
    ),
    dated_by="report_date",
    amount="revenue_usd",
)

SSP_REPORT = TableSpec(
    "ssp_report",
    (
        required("report_date", DATE),
        required("publisher_id"),
        required("placement_type"),
        optional("site_type"),
        optional("country_code"),
        required("impressions", COUNT),
        required("revenue_usd", USD),
        required("received_at", TIME),
    ),
    dated_by="report_date",
    amount="revenue_usd",
)

SYNDICATION_REVENUE = TableSpec(
    "syndication_revenue",
    (
        required("transaction_date", DATE),
        required("partner_name"),
        required("content_property"),
        required("article_count", COUNT),
        required("flat_fee", USD),
        required("revenue_share", USD),
        required("total_revenue", USD),
        required("received_at", TIME),
    ),
    dated_by="transaction_date",
    amount="total_revenue",
)

MAPPING = TableSpec(
    "line_items_mapping",
    (required("line_item_id"), required("advertiser")),
    key=("line_item_id",),
)

MAPPING_EDITS = TableSpec(
    "line_item_updates",
    (
        required("update_id", COUNT),
        required("line_item_id"),
        optional("advertiser"),
        required("changed_at", TIME),
    ),
    key=("update_id",),
)

COUNTRY_SPELLINGS = TableSpec(
    "country_spellings", (required("spelling"), required("country")), key=("spelling",)
)

LANDING_RECORDS = TableSpec(
    "landing_records",
    (
        required("record_id", COUNT),
        optional("feed"),
        optional("payload"),
        required("received_at", TIME),
    ),
    dated_by="received_at",
)

LEDGER = TableSpec(
    "ledger_history",
    (
        required("event_date", DATE),
        optional("rounded_hour", INT),
        required("event"),
        required("organization_id"),
        optional("adunit"),
        optional("media_type"),
        optional("network"),
        optional("domain"),
        optional("line_item"),
        optional("advertiser"),
        optional("ad_deal_type"),
        optional("demand_owner"),
        optional("country"),
        required("revenue", USD),
        required("event_count", COUNT),
    ),
    dated_by="event_date",
    section=LEDGER_SECTION,
    amount="revenue",
)

# The grain columns identify a ledger row. In nullable string columns, '' and null are equivalent.
MEASURES = ("revenue", "event_count")
GRAIN = tuple(name for name in LEDGER.columns if name not in MEASURES)
OPTIONAL_TEXT = tuple(
    field.name for field in LEDGER.fields if field.nullable and field.dataType == TEXT
)

FACT_TABLES = (
    AD_EVENTS,
    GAM_TRANSFER,
    PARTNER_REPORTS,
    SSP_REPORT,
    SYNDICATION_REVENUE,
)
SOURCE_TABLES = (*FACT_TABLES, MAPPING)
ALL_TABLES = (*SOURCE_TABLES, LEDGER, MAPPING_EDITS, COUNTRY_SPELLINGS, LANDING_RECORDS)
