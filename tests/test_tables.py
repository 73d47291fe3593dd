from __future__ import annotations

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from adledger.sources.frames import (
    ConstraintError,
    conform_to_schema,
    validate_constraints,
)
from adledger.sources.schemas import AD_EVENTS, LEDGER, MAPPING
from adledger.sources.scratch import materialize, new_scratch_path, get_checkpoint_dir
from tests.faults import fail_during_overwrite
from tests.rows import (
    EVENT_DATE,
    list_data_files,
    event,
    create_df,
    ledger_row,
    mapping_row,
    to_arrow,
    values,
)

EARLIER = date(2024, 1, 14)
LATER = date(2024, 1, 16)


@pytest.fixture
def ledger(spark, target):
    return target.store(
        LEDGER,
        create_df(
            spark,
            LEDGER,
            [ledger_row(event_date=day) for day in (EARLIER, EVENT_DATE, LATER)],
        ),
    )


def read_with_doubled_revenue(table, dates):
    return table.read(dates).withColumn("revenue", col("revenue") * 2)


def test_open_creates_empty_table_with_schema_and_reopen_preserves_rows(spark, target):
    table = target.open(AD_EVENTS)
    assert table.read().schema == AD_EVENTS.schema.toNullable()
    assert table.read().count() == table.read([EVENT_DATE]).count() == 0
    table.append(create_df(spark, AD_EVENTS, [event()]))
    assert target.open(AD_EVENTS).read().count() == 1
    assert target.empty(AD_EVENTS).read().count() == 0


def test_date_filters_return_same_rows_for_single_file_and_partitioned_tables(
    sources_of, target
):
    timestamps = [
        "2024-01-14 23:59:59.999999",
        "2024-01-15 00:00",
        "2024-01-15 23:59:59",
        "2024-01-16 00:00",
    ]
    sources = sources_of(ad_events=[event(event_ts=ts) for ts in timestamps])
    target.store(AD_EVENTS, sources.read(AD_EVENTS))
    for warehouse in (sources, target):
        assert values(warehouse.read(AD_EVENTS, [EVENT_DATE]), "event_ts") == list(
            map(datetime.fromisoformat, timestamps[1:3])
        )
        assert (
            warehouse.read(AD_EVENTS, [date(2020, 1, 1)]).count()
            == warehouse.read(AD_EVENTS, []).count()
            == 0
        )
        assert warehouse.as_of(datetime(2024, 1, 15)).read(AD_EVENTS).count() == 1


def test_unpartitioned_source_file_cannot_be_truncated(sources_of):
    sources = sources_of(ledger_history=[ledger_row()])
    with pytest.raises(ValueError, match="not stored by date"):
        sources.empty(LEDGER)
    assert sources.read(LEDGER).count() == 1


def test_replace_overwrites_only_given_partitions_and_clears_those_without_rows(
    spark, ledger
):
    untouched_files = {
        path for path in list_data_files(ledger.path) if str(EARLIER) in path
    }
    ledger.replace(
        create_df(spark, LEDGER, [ledger_row(revenue=7)]), [EVENT_DATE, LATER]
    )
    assert values(ledger.read(), "event_date", "revenue") == [
        (EARLIER, 1),
        (EVENT_DATE, 7),
    ]
    assert untouched_files < list_data_files(ledger.path)
    assert not any(str(LATER) in path for path in list_data_files(ledger.path))


def test_rewrite_can_read_target_table_and_cleans_up_staging_files(target, ledger):
    ledger.rewrite(
        read_with_doubled_revenue(ledger, [EVENT_DATE]), [EVENT_DATE], label="a/b c"
    )
    assert values(ledger.read(), "revenue") == [1, 1, 2]
    assert ledger.has_applied("a/b c") and not ledger.has_applied("a")
    assert list_data_files(target.path("_staged")) == set()


def test_failed_audit_leaves_table_unchanged(target, ledger):
    with pytest.raises(ValueError, match="refused"), ledger.rewriting(
        read_with_doubled_revenue(ledger, [EVENT_DATE]), [EVENT_DATE]
    ):
        raise ValueError("refused")
    assert values(target.open(LEDGER).read(), "revenue") == [1, 1, 1]


def test_next_writer_recovers_interrupted_rewrite_exactly_once(target, ledger):
    with fail_during_overwrite(LEDGER):
        ledger.rewrite(
            read_with_doubled_revenue(ledger, [EVENT_DATE, LATER]),
            [EVENT_DATE, LATER],
            label="double",
        )
    assert ledger.read().count() == 1

    assert values(target.open(LEDGER).read(), "revenue") == [1, 2, 2]
    assert ledger.has_applied("double")
    ledger.rewrite(read_with_doubled_revenue(ledger, [EVENT_DATE]), [EVENT_DATE])
    assert values(target.open(LEDGER).read(), "revenue") == [1, 2, 4]


def test_append_ignores_orphaned_task_output_from_interrupted_write(spark, ledger):
    orphaned_dir = Path(
        ledger.path,
        "_temporary/0/task_20240115000000_0001_m_000000/event_date=2024-01-15",
    )
    orphaned_dir.mkdir(parents=True)
    pq.write_table(
        to_arrow(LEDGER, [ledger_row()]).drop_columns("event_date"),
        orphaned_dir / "part-0.parquet",
    )
    ledger.append(create_df(spark, LEDGER, [ledger_row()]))
    assert ledger.read().count() == 4


def test_put_batch_is_idempotent(spark, target):
    table = target.open(AD_EVENTS.by_batch("arrivals"))
    batch_df = create_df(spark, AD_EVENTS, [event(), event()])
    assert [table.put_batch(batch_df, batch_id) for batch_id in (0, 1, 1)] == [
        [EVENT_DATE]
    ] * 3
    assert table.put_batch(batch_df.filter("false"), 2) == []
    assert values(table.read(), "batch_id") == [0, 0, 1, 1]


def test_missing_measure_defaults_to_zero_but_null_is_rejected(spark, target):
    events_df = create_df(spark, AD_EVENTS, [event(cpm=None)])
    assert values(
        conform_to_schema(events_df.drop("cpm", "url"), AD_EVENTS), "cpm", "url"
    ) == [(0, None)]
    table = target.open(AD_EVENTS)
    with pytest.raises(Exception, match="ad_events.cpm must not be null"):
        table.append(events_df)
    assert table.read().count() == 0


def test_validate_constraints_reports_all_violations(spark):
    events_df = create_df(
        spark, AD_EVENTS, [event(event=None, cpm=None), event(event=None), event()]
    )
    mapping_df = create_df(
        spark,
        MAPPING,
        [mapping_row("L1", "a"), mapping_row("L1", "b"), mapping_row("L2", "a")],
    )
    with pytest.raises(ConstraintError) as exc_info:
        validate_constraints([(AD_EVENTS, events_df), (MAPPING, mapping_df)])
    assert str(exc_info.value).split("; ") == [
        "ad_events.cpm breaks not_null (1)",
        "ad_events.event breaks not_null (2)",
        "line_items_mapping.line_item_id breaks unique (1)",
    ]


def test_scratch_paths_are_under_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark).startswith(checkpoint_dir)
    assert new_scratch_path(spark) != new_scratch_path(spark)
    assert materialize(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_missing_checkpoint_dir_raises_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
