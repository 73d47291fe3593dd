"""Tests for raw record ingestion and the validation that keeps bad input out of the ledger."""

from __future__ import annotations

from decimal import Decimal

import pytest

from adledger.plans import ingest, queries
from adledger.quality import queries as checks
from adledger.quality.events import FAILING_EVENTS, run_quality_gate
from adledger.sources import landing
from adledger.sources.frames import ConstraintError
from adledger.sources.results import write_result
from adledger.sources.schemas import (
    AD_EVENTS,
    FACT_TABLES,
    LANDING_RECORDS,
    MAPPING,
    SYNDICATION_REVENUE,
)
from adledger.sources.table import Table
from adledger.streaming.queries import stream_source_ingest
from tests.faults import fail_on_call
from tests.rows import (
    EVENT_DATE,
    list_data_files,
    mapping_update,
    event,
    create_df,
    mapping_row,
    payment,
    record,
    ssp_row,
    values,
)

VALID_PAYLOAD = (
    '{"event_ts": "2024-01-15 08:00:00", "event": "served", "organization_id": "org"}'
)


def payload_with_fields(fields: str) -> str:
    return f"{VALID_PAYLOAD[:-1]}, {fields}}}"


def test_records_get_first_matching_rejection_reason(spark):
    # The corrupted payloads are synthetic test data.
    cases = [
        ("ad_events", f" {VALID_PAYLOAD}\n", None),
        (
            "ad_events",
            payload_with_fields(
                '"cpm": "1.5", "extra": {"cpm": null}, "impressions": "many"'
            ),
            None,
        ),
        ("ad_events", payload_with_fields('"cpm": 1e2'), None),
        ("ad_events", event(event=""), None),
        ("ssp_report", ssp_row(impressions="12"), None),
        ("ssp_report", ssp_row(impressions=2**63 - 1), None),
        ("AD_EVENTS", VALID_PAYLOAD, "unknown_feed"),
        (None, None, "unknown_feed"),
        *[
            ("ad_events", text, "malformed")
            for text in (None, "", "null", "5", '"x"', '""', "[]", "{'event': 1}")
        ],
        *[
            ("ad_events", VALID_PAYLOAD + suffix, "malformed")
            for suffix in ("x", ",{}", "]", "{}")
        ],
        ("ad_events", VALID_PAYLOAD[:-1], "malformed"),
        ("ad_events", f"[{VALID_PAYLOAD}]", "malformed"),
        ("ad_events", payload_with_fields('"cpm": NaN'), "malformed"),
        ("ad_events", payload_with_fields('"url": oops, "country": "XA"'), "malformed"),
        (
            "ad_events",
            payload_with_fields('"url": "a\\qb", "country": "XA"'),
            "malformed",
        ),
        ("ad_events", "{}", "missing_required"),
        ("ad_events", event(cpm=None, event_ts="soon"), "missing_required"),
        ("ad_events", VALID_PAYLOAD.replace('"event"', '"Event"'), "missing_required"),
        ("ad_events", event(event_ts="soon", cpm="n/a"), "bad_time"),
        *[
            ("ad_events", event(event_ts=text), "bad_time")
            for text in (
                "",
                "2024-01-15",
                "2024-01-15T08:00:00",
                "2024-01-15 24:00:00",
                "2024-01-15 08:00:00\n",
            )
        ],
        *[
            ("ssp_report", ssp_row(report_date=text), "bad_time")
            for text in ("2023-02-29", "2024-1-5", 20240115)
        ],
        *[
            ("ad_events", event(cpm=value), "bad_number")
            for value in ("", "1,5", "NaN", True, [1], 10**12)
        ],
        *[
            ("ssp_report", ssp_row(impressions=value), "bad_number")
            for value in (1.5, 2**63)
        ],
        ("line_items_mapping", mapping_row("L1", None), "missing_required"),
        ("line_items_mapping", mapping_row("L1", "first"), None),
        ("line_items_mapping", mapping_row("L1", "second"), "duplicate_key"),
    ]
    records = [
        record(record_id, feed, payload)
        for record_id, (feed, payload, _) in enumerate(cases)
    ]
    with ingest.checked_delivery(
        create_df(spark, LANDING_RECORDS, records * 2)
    ) as validated_df:
        reasons = values(validated_df, "record_id", "reason")
    assert [(*cases[record_id][:2], reason) for record_id, reason in reasons] == cases


def test_parsing_preserves_exact_values(spark):
    payload = (
        '{"transaction_date": "2024-02-29", "partner_name": " caf\\u00e9 \\"x\\" ", "content_property": "",'
        ' "flat_fee": 1234567890123456789.123456789, "revenue_share": "-0.000000001", "article_count": 1e3}'
    )
    records_df = create_df(
        spark, LANDING_RECORDS, [record(1, "syndication_revenue", payload)]
    )
    with ingest.checked_delivery(records_df) as validated_df:
        row = landing.accepted_rows(validated_df, SYNDICATION_REVENUE).first()
    assert (row.partner_name, row.content_property, row.article_count) == (
        ' café "x" ',
        "",
        1000,
    )
    assert row.flat_fee == Decimal("1234567890123456789.123456789")
    assert (row.revenue_share, row.total_revenue) == (Decimal("-0.000000001"), 0)


@pytest.mark.parametrize(
    "load", [queries.event_ingest, queries.source_tables_load, stream_source_ingest]
)
def test_batch_and_stream_loads_do_not_treat_unparseable_fields_as_missing(
    spark, sources_of, target, load
):
    # The corrupted payloads are synthetic test data.
    cases = {
        '"cpm":{"a":1,"a":2}': "bad_number",
        '"url":"a\\u12"': "malformed",
        '"unknown":"a\\u12", "cpm": 1': "malformed",
        '"cpm":1e400': "bad_number",
        '"cpm":1,"cpm":null': "missing_required",
        '"cpm":null,"cpm":2': Decimal(2),
        '"cpm":123456789012.345678e0': Decimal("123456789012.345678"),
        '"url":"\\\\\\": 1e5","x":[1e5,{"y":-2}],"c\\u0070m" : -999999999999.999999': Decimal(
            "-999999999999.999999"
        ),
        f'"url":"{"a" * 50_000}","x":[{"1," * 20_000}1],"cpm":25E-1': Decimal("2.5"),
    }
    records = [
        record(record_id, "ad_events", payload_with_fields(fields))
        for record_id, fields in enumerate(cases)
    ]
    load(spark, sources_of(landing_records=records).root, output=target.root)
    loaded_df = target.read(ingest.with_record_id(AD_EVENTS))
    outcomes = values(loaded_df, "record_id", "cpm") + values(
        target.read(ingest.QUARANTINE), "record_id", "reason"
    )
    assert sorted(outcomes) == list(enumerate(cases.values()))
    assert values(loaded_df.filter("cpm < 0"), "url") == ['\\": 1e5']


def test_schema_drift_counts_record_with_duplicate_json_key_once(spark, sources_of):
    sources = sources_of(
        landing_records=[
            record(1, "ad_events", payload_with_fields('"url": "a", "url": null'))
        ]
    )
    drift_df = checks.payload_schema_drift(spark, sources.root).filter(
        "field_name = 'url'"
    )
    assert values(drift_df, "present_records", "null_records", "absent_records") == [
        (1, 1, 0)
    ]


def test_mapping_records_are_loaded_or_quarantined_exactly_once(
    spark, sources_of, target
):
    payloads = [
        mapping_row("new", "N"),
        mapping_row("new", "N"),
        mapping_row("kept", "X"),
        mapping_row("withdrawn", "W"),
        mapping_row("kept", None),
        "{",
    ]
    sources = sources_of(
        line_items_mapping=[mapping_row("kept", "K"), mapping_row("withdrawn", "Old")],
        line_item_updates=[mapping_update(1, "withdrawn", None)],
        landing_records=[
            record(record_id, "line_items_mapping", payload)
            for record_id, payload in enumerate(payloads)
        ]
        * 2,
    )
    expected = [
        (0, "new", "loaded", "N"),
        (1, "new", "duplicate_key", "N"),
        (2, "kept", "duplicate_key", "K"),
        (3, "withdrawn", "loaded", "W"),
        (4, "kept", "missing_required", "K"),
        (5, None, "malformed", None),
    ]
    outcomes_df = queries.mapping_append(spark, sources.root, output=target.root)
    assert values(outcomes_df, *outcomes_df.columns) == expected
    ingest.append_records(sources.read(LANDING_RECORDS), target)
    assert values(ingest.mapping_outcomes(target), *outcomes_df.columns) == expected


@pytest.mark.parametrize(
    ("mode", "keys"), [("append", "ba"), ("append", "bb"), ("replace", "bb")]
)
def test_write_with_duplicate_mapping_key_fails_and_leaves_table_unchanged(
    spark, target, mode, keys
):
    path = target.store(
        MAPPING, create_df(spark, MAPPING, [mapping_row("a", "A")])
    ).path
    files_before = list_data_files(path)
    with pytest.raises(ConstraintError, match="line_item_id breaks unique"):
        write_result(
            target,
            MAPPING.name,
            create_df(spark, MAPPING, [mapping_row(key, "New") for key in keys]),
            mode,
        )
    assert list_data_files(path) == files_before


def create_landing_df(spark, record_ids=range(5)):
    feed_payloads = [
        ("ad_events", event()),
        ("ad_events", event()),
        ("syndication_revenue", payment()),
        ("ssp_report", "{"),
        ("ssp_report", ssp_row()),
    ]
    return create_df(
        spark,
        LANDING_RECORDS,
        [record(record_id, *feed_payloads[record_id]) for record_id in record_ids],
    )


def test_overlapping_and_interrupted_batches_load_each_record_once(spark, target):
    ingest.append_records(create_landing_df(spark, [0, 3]), target)
    with fail_on_call(Table, "append", call=2):
        ingest.append_records(create_landing_df(spark), target)
    ingest.append_records(create_landing_df(spark), target)
    assert values(
        ingest.load_summary(target, FACT_TABLES), "feed", "loaded_rows", "rejected_rows"
    ) == [
        ("ad_events", 2, 0),
        ("ssp_report", 1, 1),
        ("syndication_revenue", 1, 0),
    ]
    assert target.read(AD_EVENTS, [EVENT_DATE]).count() == 2


def test_constraint_check_counts_violations(spark, sources_of):
    sources = sources_of(
        ad_events=[event(), event(cpm=None)],
        line_items_mapping=[mapping_row("L1", "a")] * 3,
    )
    result_df = checks.source_constraint_check(spark, sources.root)
    assert values(
        result_df.filter("NOT passed"), "column_name", "checked_rows", "violations"
    ) == [
        ("cpm", 2, 1),
        ("line_item_id", 3, 1),
    ]


def test_name_aliases_suggest_most_frequent_similar_name(spark, sources_of):
    sources = sources_of(
        ad_events=[
            event(organization_id=name)
            for name in ("north_1", "north_1", "North-1", "north_12")
        ],
        syndication_revenue=[
            payment(content_property=name)
            for name in ("North 1", "north_12", "South", "--")
        ],
    )
    suggestions = values(
        checks.feed_name_aliases(spark, sources.root), "name", "suggested_name"
    )
    assert suggestions == [("--", None), ("North 1", "north_1"), ("South", None)]


def test_quality_gate_stores_failing_events_and_overwrites_date_on_rerun(
    sources_of, target
):
    spellings = [{"spelling": "xa", "country": "XA"}]
    events = [event(network="GAM")] * 99 + [event(cpm=-1, url="HTTP://a.example")]
    result_df = run_quality_gate(
        sources_of(ad_events=events, country_spellings=spellings), target, [EVENT_DATE]
    )
    assert set(values(result_df, "passed")) == {True}
    assert values(target.read(FAILING_EVENTS), "broken_rules") == [
        ["negative_cpm", "no_network", "url_with_scheme"]
    ]

    run_quality_gate(
        sources_of(ad_events=events[:1], country_spellings=spellings),
        target,
        [EVENT_DATE],
    )
    assert target.read(FAILING_EVENTS).count() == 0
