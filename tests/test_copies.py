"""Tests that deduplication by first arrival keeps task size bounded regardless of row count."""

from __future__ import annotations

from datetime import datetime

from adledger.operators import copies


def test_deduplication_bounds_task_size_and_counts_all_duplicates_of_skewed_key(
    spark, settings, monkeypatch
):
    settings({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr(copies, "MAX_ROWS_PER_TASK", 1000)
    events_df = spark.range(0, 15_000, numPartitions=2).selectExpr(
        "string(nullif(least(id, 10000), 10000)) AS sessionid",
        "TIMESTAMP_NTZ '2024-01-15' + make_dt_interval(0, 0, 0, least(id, 6000)) AS event_ts",
        "TIMESTAMP_NTZ '2024-01-16' + make_dt_interval(0, 0, 0, 14999 - id) AS received_at",
    )
    result = (
        copies.deduplicate_by_first_arrival(events_df)
        .selectExpr("*", "spark_partition_id() AS task")
        .toArrow()
    )
    assert result.num_rows == 10_001
    duplicates = [
        (row["sessionid"], row["received_at"], row["copies"])
        for row in result.to_pylist()
        if row["copies"] > 1
    ]
    assert duplicates == [(None, datetime(2024, 1, 16), 5000)]
    assert max(result["task"].value_counts().field("counts").to_pylist()) < 2000
