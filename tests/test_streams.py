"""Test that streaming results are independent of arrival order, batch boundaries and restarts."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from itertools import permutations
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from adledger.operators.rollup import hourly_rollup
from adledger.sources.frames import ConstraintError
from adledger.sources.schemas import (
    AD_EVENTS,
    ALL_TABLES,
    FACT_TABLES,
    GAM_TRANSFER,
    LANDING_RECORDS,
    LEDGER,
    MAPPING,
    PARTNER_REPORTS,
    SSP_REPORT,
    SYNDICATION_REVENUE,
    TableSpec,
)
from adledger.sources.warehouse import Warehouse
from adledger.streaming import ledger as ledger_stream
from adledger.streaming import monitor, queries, restatement, retention, rollup
from adledger.streaming.runner import Pace
from tests.awkward import generate_edge_case_tables
from tests.compare import SQL_BY_QUERY, assert_matches_sql, row_counts
from tests.faults import fail_before_batch_commit, fail_during_overwrite
from tests.rows import (
    actual,
    list_data_files,
    event,
    create_df,
    gam_event,
    mapping_row,
    partner_event,
    partner_report,
    payment,
    get_file_sections,
    corrupt_files,
    to_arrow,
    values,
)

STREAMED_TABLES = {
    "stream_hourly_rollup": [AD_EVENTS],
    "stream_late_events": [AD_EVENTS],
    "stream_late_actuals": [GAM_TRANSFER],
    "stream_partner_reports": [PARTNER_REPORTS],
    "stream_daily_feeds": [SSP_REPORT, SYNDICATION_REVENUE],
    "stream_reconciled_ledger": list(FACT_TABLES),
    "stream_source_ingest": [LANDING_RECORDS],
    "stream_event_dedup": [AD_EVENTS],
    "stream_gam_match": [AD_EVENTS, GAM_TRANSFER],
    "stream_visit_revenue": [AD_EVENTS],
    "stream_revenue_monitor": [AD_EVENTS],
}


def append_file(source_dir: Path, spec: TableSpec, rows: list[dict]) -> None:
    """Append rows to a source table as a new Parquet file."""
    table_dir = source_dir / f"{spec.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow(spec, rows), table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_matches_sql_with_out_of_order_batches_replay_and_empty_file(
    spark, tmp_path, name
):
    source_dir = tmp_path / "sources"
    tables = generate_edge_case_tables(seed=2)
    for rows in tables.values():
        Random(0).shuffle(rows)

    def run_stream():
        return getattr(queries, name)(
            spark, str(source_dir), output=str(tmp_path / "out"), pace=Pace(max_files=1)
        )

    for spec in ALL_TABLES:
        append_file(
            source_dir,
            spec,
            (
                tables[spec.name][::2]
                if spec in STREAMED_TABLES[name]
                else tables[spec.name]
            ),
        )
    run_stream()
    for spec in STREAMED_TABLES[name]:
        append_file(source_dir, spec, tables[spec.name][1::2])
    with fail_before_batch_commit():
        run_stream()
    append_file(source_dir, STREAMED_TABLES[name][0], [])
    assert_matches_sql(run_stream(), SQL_BY_QUERY[name], source_dir)


def test_interrupted_merge_recovers_without_data_loss_or_duplicates(spark, tmp_path):
    source_dir = tmp_path / "sources"
    output_dir = str(tmp_path / "out")
    append_file(source_dir, MAPPING, [])
    append_file(source_dir, AD_EVENTS, [event()])
    queries.stream_hourly_rollup(spark, str(source_dir), output=output_dir)
    append_file(source_dir, AD_EVENTS, [event(), event()])
    with fail_during_overwrite(LEDGER):
        queries.stream_hourly_rollup(spark, str(source_dir), output=output_dir)
    assert values(
        queries.stream_hourly_rollup(spark, str(source_dir), output=output_dir),
        "event_count",
    ) == [3]


def test_late_events_are_routed_to_side_table_unchanged(spark, sources_of, target):
    on_time = event(event_ts="2024-01-14 23:59", received_at="2024-01-15 00:59:59")
    late = event(event_ts="2024-01-14 23:59", received_at="2024-01-15 01:00", adunit="")
    sources = sources_of(ad_events=[on_time, late, late])
    assert values(
        queries.stream_late_events(spark, sources.root, output=target.root),
        "event_count",
    ) == [1]
    assert row_counts(target.read(rollup.LATE_EVENTS).drop("batch_id")) == row_counts(
        create_df(spark, AD_EVENTS, [late, late])
    )


def test_late_event_merges_two_visits_across_midnight(spark, tmp_path):
    source_dir = tmp_path / "sources"
    output_dir = str(tmp_path / "out")
    append_file(
        source_dir,
        AD_EVENTS,
        [gam_event(event_ts=ts) for ts in ("2024-01-14 23:20", "2024-01-15 00:20")],
    )
    assert values(
        queries.stream_visit_revenue(spark, str(source_dir), output=output_dir),
        "event_count",
    ) == [1, 1]
    append_file(source_dir, AD_EVENTS, [gam_event(event_ts="2024-01-14 23:50")])
    assert values(
        queries.stream_visit_revenue(spark, str(source_dir), output=output_dir),
        "event_count",
    ) == [3]


def test_actuals_restate_only_matching_event_dates_regardless_of_age(
    sources_of, target
):
    events = [
        gam_event(),
        gam_event(event_ts="2024-01-06"),
        gam_event(event_ts="2024-01-14", sessionid="x"),
    ]
    sources = sources_of(ad_events=events, gam_data_transfer=[actual()])
    path = target.store(
        LEDGER, hourly_rollup(sources.read(AD_EVENTS), sources.read(MAPPING))
    ).path
    files_before = list_data_files(path)
    restatement.restate_gam_revenue(sources, target).awaitTermination()
    assert (
        len(files_before - list_data_files(path))
        == target.read(LEDGER).filter("revenue = 0.004").count()
        == 2
    )


@pytest.fixture
def live(spark, tmp_path, target):
    """Return a function that appends a file to each given table and runs a stream until all input is processed.

    The first call writes a file for every table, leaving it empty if no rows are given.
    """

    def append_and_run(name: str, **tables: list[dict]):
        source_dir = tmp_path / "live"
        for spec in [
            spec
            for spec in ALL_TABLES
            if spec.name in tables or not source_dir.exists()
        ]:
            append_file(source_dir, spec, tables.get(spec.name, []))
        return getattr(queries, name)(spark, str(source_dir), output=target.root)

    return append_and_run


MORNING_AND_AFTERNOON_TABLES = {
    "ad_events": [
        gam_event(),
        partner_event(),
        gam_event(event_ts="2024-01-15 15:30", sessionid="later"),
        partner_event(event_ts="2024-01-15 15:30", country="XB"),
    ],
    "gam_data_transfer": [
        actual(),
        actual(event_ts="2024-01-15 15:30", session_id="later"),
    ],
    "demand_partner_reports": [partner_report(), partner_report(geo="xb")],
    "syndication_revenue": [payment()],
}


@pytest.mark.parametrize(
    ("name", "table", "batch", "section"),
    [
        ("stream_hourly_rollup", "ledger_history", {"ad_events": [gam_event()]}, "h08"),
        (
            "stream_late_actuals",
            "ledger_history",
            {"gam_data_transfer": [actual()]},
            "h08",
        ),
        (
            "stream_partner_reports",
            "ledger_history",
            {"demand_partner_reports": [partner_report()]},
            "h08",
        ),
        (
            "stream_daily_feeds",
            "ledger_history",
            {"syndication_revenue": [payment()]},
            "syndication",
        ),
        ("stream_visit_revenue", "visits", {"ad_events": [gam_event()]}, "h08"),
        (
            "stream_reconciled_ledger",
            "ledger_history",
            {"ad_events": [partner_event()]},
            "h08",
        ),
        (
            "stream_reconciled_ledger",
            "ledger_history",
            {"gam_data_transfer": [actual()]},
            "h08",
        ),
    ],
)
def test_small_batch_rewrites_only_affected_section(
    live, tmp_path, target, name, table, batch, section
):
    live(name, **MORNING_AND_AFTERNOON_TABLES)
    path = target.path(f"{table}.parquet")
    files_before = list_data_files(path)
    corrupt_files(tmp_path / "live", "ad_events.parquet/0.parquet")
    live(name, **batch)
    assert (
        get_file_sections(files_before - list_data_files(path))
        == get_file_sections(list_data_files(path) - files_before)
        == {section}
    )


@pytest.mark.parametrize(
    ("name", "rows"), [("stream_event_dedup", 2), ("stream_gam_match", 3)]
)
def test_small_batch_does_not_read_other_hour_partitions(live, target, name, rows):
    live(name, **MORNING_AND_AFTERNOON_TABLES)
    original_contents = corrupt_files(target.root, "**/section=h15/**/part-*.parquet")
    result_df = live(name, ad_events=[gam_event()])
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert result_df.count() == rows


@pytest.mark.parametrize("order", list(permutations(range(3)))[1::2])
def test_late_event_updates_payer_and_reallocates_revenue_across_hours(live, order):
    batches = [
        {
            "ad_events": [
                partner_event(),
                partner_event(event_ts="2024-01-15 15:30"),
                gam_event(),
            ]
        },
        {
            "demand_partner_reports": [partner_report()],
            "gam_data_transfer": [actual(event_ts="2024-01-18 23:59")],
        },
        {
            "ad_events": [partner_event(paying_entity="rival")],
            "gam_data_transfer": [actual(event_ts="2024-01-19")],
        },
    ]
    for batch_index in order:
        ledger_df = live("stream_reconciled_ledger", **batches[batch_index])
    assert values(ledger_df, "rounded_hour", "revenue") == [
        (8, Decimal("0.002")),
        (8, Decimal("0.004")),
        (15, 100),
    ]


@pytest.mark.parametrize(
    "name", ["stream_hourly_rollup", "stream_late_actuals", "stream_reconciled_ledger"]
)
def test_duplicate_mapping_key_fails_stream(live, name):
    with pytest.raises(Exception, match=ConstraintError.__name__):
        live(
            name,
            **MORNING_AND_AFTERNOON_TABLES,
            line_items_mapping=[mapping_row("L1", "a")] * 2,
        )


def test_external_feeds_share_single_batch_scan(spark, live, monkeypatch):
    original_start = ledger_stream.start
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(record_batches):
        for record_batch in record_batches:
            rows_read.add(len(record_batch))
            yield record_batch

    def start_with_row_count(name, stream_df, on_batch, *args):
        return original_start(
            name,
            stream_df,
            lambda df, batch_id: on_batch(
                df.mapInArrow(count_rows, df.schema), batch_id
            ),
            *args,
        )

    monkeypatch.setattr(ledger_stream, "start", start_with_row_count)
    assert live("stream_reconciled_ledger", **MORNING_AND_AFTERNOON_TABLES).count() == 5
    assert rows_read.value == 3 * sum(map(len, MORNING_AND_AFTERNOON_TABLES.values()))


def test_purged_dates_are_removed_from_side_tables_and_not_restated_by_late_data(
    live, target
):
    counts_before = row_counts(
        live("stream_reconciled_ledger", **MORNING_AND_AFTERNOON_TABLES)
    )
    assert retention.purge_side_tables(target, date(2024, 6, 1))[
        "ad_events_received"
    ] == [date(2024, 1, 15)]
    assert {path.split("/")[0] for path in list_data_files(target.root)} == {
        "ledger_history.parquet"
    }
    assert (
        row_counts(
            live(
                "stream_reconciled_ledger",
                ad_events=[event()],
                syndication_revenue=[payment()],
            )
        )
        == counts_before
    )


def test_monitor_does_not_modify_caller_session_config(
    spark, sources_of, target, monkeypatch
):
    key = "spark.sql.shuffle.partitions"
    monkeypatch.setattr(
        monitor,
        "start",
        lambda _name, df, *_args, **_kwargs: (
            df.sparkSession.conf.get(key),
            spark.conf.get(key),
        ),
    )
    assert monitor.monitor_networks(sources_of(), target) == (
        str(monitor.STATE_PARTITIONS),
        "8",
    )


def test_running_stream_processes_appends_to_source_table(spark, tmp_path, target):
    sources = Warehouse(spark, str(tmp_path / "sources"))
    sources.empty(MAPPING)
    events_table = sources.open(AD_EVENTS)
    query = rollup.roll_up_events(sources, target, Pace(every="1 second"))
    try:
        for _ in range(2):
            events_table.append(create_df(spark, AD_EVENTS, [event()]))
            query.processAllAvailable()
    finally:
        query.stop()
    assert values(target.read(LEDGER), "event_count") == [2]
