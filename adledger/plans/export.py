"""Export monthly revenue statements as CSV files for publishers and finance tools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from adledger.functions.money import money_sum
from adledger.functions.text import blanks_to_null
from adledger.sources.results import read_csv, write_csv
from adledger.sources.schemas import COUNT, USD, optional, required
from adledger.sources.warehouse import Warehouse

STATEMENTS_FOLDER = "publisher_statements"
STATEMENT_SCHEMA = StructType(
    [
        required("statement_month"),
        required("organization_id"),
        required("event"),
        optional("advertiser"),
        required("revenue", USD),
        required("event_count", COUNT),
    ]
)


def monthly_statements(ledger_df: DataFrame) -> DataFrame:
    """Aggregate revenue and event count by month, organization, event type and advertiser."""
    month = expr("left(string(event_date), 7) AS statement_month")
    return ledger_df.groupBy(
        month, "organization_id", "event", *blanks_to_null("advertiser")
    ).agg(
        money_sum("revenue").alias("revenue"), F.sum("event_count").alias("event_count")
    )


def export_statements(ledger_df: DataFrame, target: Warehouse) -> DataFrame:
    """Write the statements as CSV partitioned by month, overwriting any previous export, and read them back."""
    output_path = target.path(STATEMENTS_FOLDER)
    # Format explicitly: by default the CSV writer uses scientific notation for small amounts.
    formatted_revenue = expr(
        "trim(to_char(revenue, 'MI9999999999999999990.000000000'))"
    )
    write_csv(
        monthly_statements(ledger_df).withColumn("revenue", formatted_revenue),
        output_path,
        folder_by="statement_month",
    )
    return read_csv(target.spark, output_path, STATEMENT_SCHEMA)
