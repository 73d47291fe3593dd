"""Test the physical plan properties that let jobs scale to large tables."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame

from adledger.operators.gam import price_gam_events
from adledger.operators.partners import allocate_report_revenue, with_cell
from adledger.plans.rebuild import build_dates
from adledger.reports.advertisers import top_per_organization
from adledger.sources.frames import conform_to_schema
from adledger.sources.schemas import AD_EVENTS, GAM_TRANSFER, LEDGER, PARTNER_REPORTS
from adledger.sources.warehouse import Warehouse
from tests.rows import EVENT_DATE, list_data_files

# Spark's broadcast and partition split thresholds, adjusted for test-sized data.
SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
}
FULL_PLAN_CONF = {"spark.sql.maxMetadataStringLength": "2000"}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Generate events for one date, a third of which have the hot key '0' as session and organization."""
    keys_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id", "string(if(id % 3 = 0, 0, id)) AS key"
    )
    return keys_df.selectExpr(
        "key AS sessionid",
        "key AS organization_id",
        "sha2(string(id), 256) AS url",
        "TIMESTAMP_NTZ '2024-01-15' + make_dt_interval(0, 0, 0, id) AS event_ts",
        "event_ts AS received_at",
        "'served' AS event",
        "'GAM' AS network",
        "'L1' AS line_item",
        "'XA' AS country",
    )


@pytest.fixture
def transfer(skewed) -> DataFrame:
    return conform_to_schema(
        skewed.selectExpr("sessionid AS session_id", "line_item AS line_item_id"),
        GAM_TRANSFER,
    )


@pytest.fixture
def sources(spark, data_dir) -> Warehouse:
    return Warehouse(spark, str(data_dir / "sf0.001"))


def test_price_join_uses_skew_join_for_hot_session(skewed, transfer, settings):
    settings(SMALL_CLUSTER_CONF)
    priced_df = price_gam_events(skewed, transfer, "sum")
    assert len(priced_df.collect()) == 60_000
    assert "skew=true" in get_executed_plan(priced_df)


def test_null_sessions_do_not_skew_price_join(skewed, transfer, settings):
    settings({**SMALL_CLUSTER_CONF, "spark.sql.adaptive.enabled": "false"})
    priced_df = price_gam_events(
        skewed.replace("0", None, "sessionid"), transfer, "sum"
    )
    partition_sizes = (
        priced_df.selectExpr("spark_partition_id() AS task", "actual_cpm")
        .toArrow()["task"]
        .value_counts()
    )
    assert (
        len(partition_sizes) == 40
        and max(partition_sizes.field("counts").to_pylist()) < 2000
    )


def test_allocation_uses_skew_join_for_hot_cell(skewed, settings):
    settings(SMALL_CLUSTER_CONF)
    candidates_df = skewed.selectExpr(
        "*", "to_date(event_ts) AS event_date", "'p' AS payer", "1L AS event_count"
    )
    allocated_df = allocate_report_revenue(
        candidates_df,
        conform_to_schema(
            with_cell(candidates_df, "event_date", "payer"), PARTNER_REPORTS
        ),
    )
    assert len(allocated_df.collect()) == 60_000
    assert "skew=true" in get_executed_plan(allocated_df)
    assert "Window" not in get_executed_plan(allocated_df)


def test_large_date_partition_is_written_by_multiple_tasks(skewed, settings, target):
    settings(SMALL_CLUSTER_CONF)
    table = target.store(AD_EVENTS, skewed)
    assert table.partition_dates() == [EVENT_DATE]
    assert len(list_data_files(table.path)) >= 4


def test_read_by_date_prunes_partitions(sources, target):
    table = target.store(AD_EVENTS, sources.read(AD_EVENTS))
    partition_dirs = {
        path.split("/")[-2]
        for path in table.read([EVENT_DATE, date(2024, 1, 9)]).inputFiles()
    }
    assert partition_dirs == {"day=2024-01-15", "day=2024-01-09"}


def test_build_has_no_python_udfs_and_forces_only_single_row_broadcasts(
    sources, settings
):
    settings(SMALL_CLUSTER_CONF | FULL_PLAN_CONF)
    plan = get_executed_plan(build_dates(sources, [EVENT_DATE]))
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)
    assert "EqualTo(network,GAM)" in plan
    assert plan.count("BroadcastExchange") == plan.count("EqualTo(line_item_id,)")


def test_top_advertisers_apply_group_limit_before_shuffle(sources):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(top_per_organization(sources.read(LEDGER))),
    )
