"""Test the exact reports on small handwritten datasets covering ties and boundary values."""

from __future__ import annotations

from datetime import date, timedelta

from adledger.plans import aliases, queries
from adledger.sources.schemas import LEDGER
from tests.by_hand import MONTH, TODAY, assert_rows, today_at
from tests.compare import row_counts
from tests.rows import (
    actual,
    mapping_update,
    event,
    gam_event,
    ledger_row,
    mapping_row,
    partner_event,
    partner_report,
    payment,
    ssp_row,
)

REPORT_KEY = (TODAY, "buyer", "org", "xa")


def test_nearest_actual_matches_within_one_hour_and_breaks_ties_by_time_arrival_and_price(
    answer,
):
    candidates_by_session = {
        "nearer": [("08:20", "09:00", 1), ("08:39", "09:00", 2)],
        "earlier": [("08:20", "09:00", 3), ("08:40", "10:00", 1)],
        "resent": [("08:40", "09:00", 1), ("08:40", "10:00", 4)],
        "cheaper": [("08:30", "09:00", 6), ("08:30", "09:00", 5)],
        "edge": [("07:29:59", "09:00", 1), ("09:30", "09:00", 6)],
        "beyond": [("09:30:01", "09:00", 1)],
    }
    transfer_rows = [
        actual(
            session_id=session,
            event_ts=today_at(time),
            received_at=today_at(received),
            cpm_usd=price,
        )
        for session, rows in candidates_by_session.items()
        for time, received, price in rows
    ]
    result_df = answer(
        "gam_nearest_actual",
        ad_events=[gam_event(sessionid=s) for s in candidates_by_session],
        gam_data_transfer=transfer_rows,
    )
    assert_rows(
        result_df.select("sessionid", "actual_cpm"),
        zip(candidates_by_session, [2, 3, 4, 5, 6, None]),
    )


def test_one_to_one_matching_pairs_in_order_and_leaves_extra_rows_unmatched(answer):
    events = [
        gam_event(organization_id="b"),
        gam_event(organization_id="a"),
        gam_event(organization_id="a", cpm=2),
    ]
    events += [
        gam_event(organization_id="c", sessionid="solo"),
        gam_event(organization_id="c", line_item=None),
    ]
    transfer_rows = [
        actual(),
        actual(line_item_id=None),
        actual(session_id="solo", cpm_usd=1, received_at=today_at("09:00")),
    ]
    transfer_rows += [actual(session_id="solo", cpm_usd=price) for price in (8, 7)]
    result_df = answer(
        "gam_one_to_one_matching", ad_events=events, gam_data_transfer=transfer_rows
    )
    assert_rows(
        result_df,
        [
            (TODAY, "a", 1, 1, 0.004, 0.002),
            (TODAY, "b", 0, 1, 0, 0.001),
            (TODAY, "c", 1, 1, 0.007, 0.001),
        ],
    )


def test_mean_price_rounds_half_away_from_zero(answer):
    transfer_rows = [actual(cpm_usd="0.000001"), actual(cpm_usd=0)]
    events = [gam_event(), gam_event(sessionid=None)]
    result_df = answer(
        "gam_mean_price_reconciliation",
        ad_events=events,
        gam_data_transfer=transfer_rows,
    )
    assert_rows(result_df, [(TODAY, 8, "org", "L1", 2, 1, 0.002, 0.001000001)])


MAPPING_UPDATES = [
    mapping_update(1, "L1", "A", today_at("01:00")),
    mapping_update(3, "L1", "B", today_at("02:00")),
    mapping_update(2, "L1", "overruled", today_at("02:00")),
    mapping_update(4, "L1", None, today_at("03:00")),
    mapping_update(5, "L1", "B", today_at("04:00")),
    mapping_update(6, "L2", "", today_at("05:00")),
]


def test_mapping_period_ends_only_when_advertiser_changes(answer):
    assert_rows(
        answer(
            "mapping_history",
            line_items_mapping=[mapping_row("L1", "A")],
            line_item_updates=MAPPING_UPDATES,
        ),
        [
            ("L1", 1, "A", None, today_at("02:00")),
            ("L1", 2, "B", today_at("02:00"), today_at("03:00")),
            ("L1", 3, "B", today_at("04:00"), None),
            ("L2", 1, "", today_at("05:00"), None),
        ],
    )


def test_mapping_update_effective_time_is_inclusive(answer):
    events = [
        gam_event(event_ts=today_at(time))
        for time in ("01:59:59", "02:00", "03:00", "04:00")
    ]
    tables = {
        "ad_events": events,
        "line_items_mapping": [mapping_row("L1", "A")],
        "line_item_updates": MAPPING_UPDATES,
    }
    expected = [
        (TODAY, "A", 1, 0.001, 0),
        (TODAY, "B", 2, 0.002, 0.002),
        (TODAY, None, 1, 0.001, 0.001),
    ]
    assert_rows(answer("advertiser_at_event_time", **tables), expected)


def test_restatement_diff_covers_arrivals_in_half_open_interval_between_cutoffs(answer):
    early_ts = "2024-01-14 08:00"
    first_cutoff = "2024-01-15 10:00"
    second_cutoff = "2024-01-16 10:00"
    events = [
        gam_event(event_ts=early_ts, adunit="repriced"),
        event(event_ts=early_ts, adunit="same"),
    ]
    events += [
        event(event_ts=early_ts, adunit=unit, received_at=ts)
        for unit, ts in (("new", first_cutoff), ("same", second_cutoff))
    ]
    payments = [
        payment(transaction_date="2024-01-14", received_at=ts)
        for ts in (early_ts, first_cutoff)
    ]
    result_df = answer(
        "ledger_restatement_diff",
        ad_events=[*events, event(received_at=first_cutoff)],
        gam_data_transfer=[actual(event_ts=early_ts, received_at=first_cutoff)],
        syndication_revenue=payments,
    )
    assert_rows(
        result_df.select("adunit", *result_df.columns[13:]),
        [
            ("repriced", "changed", 0.001, 0.004, 1, 1),
            ("new", "added", None, 0.001, None, 1),
            (None, "changed", 3, 6, 3, 6),
        ],
    )


def test_anomaly_is_strictly_above_twice_or_below_half_the_weekday_median(answer):
    revenue_by_org = {
        "double": 60,
        "spike": "60.000000001",
        "half": 15,
        "drop": "14.999999999",
    }
    rows = [
        ledger_row(
            organization_id=org,
            event_date=date(2023, 12, 9) + timedelta(weeks=week),
            revenue=amount,
        )
        for org, boundary_revenue in revenue_by_org.items()
        for week, amount in enumerate([1, 20, 900, 40, boundary_revenue, 9999])
    ]
    assert_rows(
        answer("revenue_anomalies", ledger_history=rows),
        [
            ("spike", "2024-01-06", 60.000000001, 30, "spike"),
            ("drop", "2024-01-06", 14.999999999, 30, "drop"),
        ],
    )


def test_deduplication_ignores_only_received_at(answer):
    events = [
        event(received_at=today_at("10:00")),
        event(received_at=today_at("09:00")),
        event(adunit=""),
    ]
    result_df = answer("event_deduplication", ad_events=events).select(
        "adunit", "received_at", "copies"
    )
    assert_rows(result_df, [(None, today_at("09:00"), 2), ("", today_at("08:30"), 1)])


def test_reports_for_unknown_ad_units_are_pooled(answer):
    reports = [
        partner_report(ad_unit=unit, revenue_usd=amount)
        for unit, amount in (("top", 7), (None, 4), ("?", 6))
    ]
    events = [partner_event(adunit=unit) for unit in ("top", "", None)]
    result_df = answer(
        "partner_adunit_allocation", ad_events=events, demand_partner_reports=reports
    )
    assert_rows(
        result_df,
        [
            (*REPORT_KEY, "top", 1, 7, 3.333333333),
            (*REPORT_KEY, None, 2, 0, 6.666666666),
        ],
    )


def test_rounding_remainder_tie_goes_to_earliest_hour(answer):
    events = [partner_event(event_ts=today_at(f"0{hour}:00")) for hour in (3, 1, 2)]
    tables = {
        "ad_events": events,
        "demand_partner_reports": [partner_report(revenue_usd=-1)],
    }
    expected = [
        (*REPORT_KEY, 1, 1, -0.333333334),
        (*REPORT_KEY, 2, 1, -0.333333333),
        (*REPORT_KEY, 3, 1, -0.333333333),
    ]
    assert_rows(answer("partner_allocation_no_remainder", **tables), expected)


def test_external_revenue_is_allocated_by_hourly_ssp_events_or_stays_daily(answer):
    events = [
        event(network="HouseSSP", event_ts=today_at(time))
        for time in ("01:00", "02:00", "02:59")
    ] + [event()]
    report = [
        ssp_row(),
        ssp_row(site_type="own_site"),
        ssp_row(report_date="2024-01-14"),
    ]
    assert_rows(
        answer("ssp_hourly_spread", ad_events=events, ssp_report=report),
        [
            (TODAY, "pub", 1, 1.666666666),
            (TODAY, "pub", 2, 3.333333333),
            ("2024-01-14", "pub", None, 5),
        ],
    )


MIXED_EVENT_TABLES = {
    "ad_events": [
        gam_event(paying_entity="a"),
        gam_event(paying_entity="exchange", sessionid="unmatched", cpm=2),
        partner_event(paying_entity="another", adunit=""),
        partner_event(),
        partner_event(event_ts=today_at("09:00")),
        partner_event(country="XB", cpm=8),
        event(network="HouseSSP", cpm=16, paying_entity=""),
        event(cpm=32),
    ],
    "gam_data_transfer": [actual(), actual(event_ts="2024-01-14 23:59", cpm_usd=64)],
    "demand_partner_reports": [
        partner_report(),
        partner_report(partner_name="reaches no row"),
    ],
    "ssp_report": [ssp_row()],
    "syndication_revenue": [payment()],
}


def test_revenue_bridge_reconciles_estimate_to_ledger(answer):
    assert_rows(
        answer("revenue_bridge", **MIXED_EVENT_TABLES),
        [
            (TODAY, "org", 0.062, 0.067, 99.996999999, 0, 3, 103.125999999),
            (TODAY, "pub", 0, 0, 0, 5, 0, 5),
        ],
    )


def test_receivables_separate_confirmed_and_estimated_revenue(answer):
    assert_rows(
        answer("payer_receivables", **MIXED_EVENT_TABLES),
        [
            (MONTH, "exchange", 0.07, 0.068, 0.002),
            (MONTH, "buyer", 100.007999999, 99.999999999, 0.008),
            (MONTH, None, 0.048, 0.016, 0.032),
            (MONTH, "HouseSSP", 5, 5, 0),
            (MONTH, "portal", 3, 3, 0),
        ],
    )


def test_revenue_is_attributed_to_individual_events(answer):
    assert_rows(
        answer("event_revenue_attribution", **MIXED_EVENT_TABLES).select(
            "adunit", "revenue", "revenue_source"
        ),
        [
            (None, 0.004, "gam_actual"),
            *((adunit, 33.333333333, "partner_report") for adunit in ("", None, None)),
            (None, 0.016, "ssp_actual"),
            *((None, revenue, "estimate") for revenue in (0.002, 0.008, 0.032)),
        ],
    )


def test_alias_resolves_to_most_frequent_spelling_of_normalized_name(
    spark, sources_of, target
):
    payers = {
        "a": "Ad-Co",
        "b": "ad co",
        "c": "ad co",
        "d": "adco",
        "e": "adco",
        "f": "--",
    }
    amounts = {"ADCO!": 10, "ad co": 4, "Ad-Co": 1, "++": 100, "unknown": 100}
    sources = sources_of(
        ad_events=[
            partner_event(adunit=unit, paying_entity=payer)
            for unit, payer in payers.items()
        ],
        demand_partner_reports=[
            partner_report(partner_name=name, revenue_usd=usd)
            for name, usd in amounts.items()
        ]
        + [partner_report(partner_name="Ad-Co", property_code="O.R.G", revenue_usd=2)],
    )
    result_df = queries.partner_alias_reconciliation(
        spark, sources.root, output=target.root
    )
    assert_rows(
        result_df.select(
            "adunit", "revenue", "revenue_without_aliases", "recovered_revenue"
        ),
        [
            ("a", 3, 1, 2),
            ("b", 7, 2, 5),
            ("c", 7, 2, 5),
            *((unit, 0.001, 0.001, 0) for unit in "def"),
        ],
    )
    expected_aliases = [
        ("partner_name", "ADCO!", "ad co", 1, 10),
        ("property_code", "O.R.G", "org", 1, 2),
    ]
    assert_rows(target.read(aliases.PARTNER_ALIASES), expected_aliases)
    first_run_counts = row_counts(target.read(LEDGER))
    assert aliases.reconcile_with_aliases(sources, target).revenue_change == 0
    assert row_counts(target.read(LEDGER)) == first_run_counts


def test_row_is_assigned_to_first_matching_business_line(answer):
    event_media_types = [
        ("served", "banner"),
        ("served", "video"),
        ("ssp_external", "video"),
        ("syndication", None),
        ("served", None),
    ]
    rows = [
        ledger_row(event=name, media_type=media, revenue=2**power)
        for power, (name, media) in enumerate(event_media_types)
    ]
    result_df = answer(
        "revenue_by_business_line",
        ledger_history=[*rows, ledger_row(organization_id="b", revenue=93)],
    )
    assert_rows(
        result_df,
        [
            (MONTH, "org", 1, 2, 4, 8, 16, 31, 0.25),
            (MONTH, "b", 0, 0, 0, 0, 93, 93, 0.75),
        ],
    )


def test_countries_and_formats_are_normalized(answer):
    rows = [
        ledger_row(country=" xA ", media_type="banner"),
        ledger_row(country="ZZ", media_type=""),
    ]
    rows += [
        ledger_row(
            event="ssp_external", country="XAA", media_type="display", revenue=5
        ),
        ledger_row(event="pageView"),
    ]
    spellings = [{"spelling": spelling, "country": "XA"} for spelling in ("xa", "xaa")]
    result_df = answer(
        "revenue_by_country", ledger_history=rows, country_spellings=spellings
    )
    assert_rows(
        result_df, [(MONTH, "XA", "display", 1, 5, 2), (MONTH, None, None, 1, 0, 1)]
    )


def test_cube_distinguishes_subtotals_from_null_values(answer):
    rows = [
        ledger_row(network="GAM", revenue=3),
        ledger_row(network="", organization_id="b", event_count=0),
    ]
    assert_rows(
        answer("revenue_cube", ledger_history=rows).filter("rolled_up IN (11, 15)"),
        [
            (11, None, "GAM", None, None, 3, 1, 1, 3000),
            (11, *[None] * 4, 1, 0, 1, None),
            (15, *[None] * 4, 4, 1, 2, 4000),
        ],
    )


def test_trend_fills_date_gaps_and_resets_month_to_date_total(answer):
    rows = [
        ledger_row(event_date="2023-12-26", revenue=2),
        ledger_row(event_date="2024-01-02", revenue=5),
    ]
    assert_rows(
        answer("revenue_trend", ledger_history=rows)
        .filter("event_date >= '2023-12-31'")
        .drop("organization_id"),
        [
            ("2023-12-31", 0, 2, 2, None, None),
            ("2024-01-01", 0, 2, 0, None, None),
            ("2024-01-02", 5, 5, 5, 2, 2.5),
        ],
    )


ADVERTISER_SPEND_ROWS = [
    ledger_row(advertiser=name, revenue=usd)
    for name, usd in zip([*"abdcEf", ""], [80, 15, 2, 2, 1, -50, 999])
]


def test_top_five_advertisers_break_ties_by_name_and_report_share_of_total(answer):
    result_df = answer(
        "top_advertisers_per_organization", ledger_history=ADVERTISER_SPEND_ROWS
    )
    expected = zip(range(1, 6), "abcdE", [1.6, 0.3, 0.04, 0.04, 0.02])
    assert_rows(
        result_df.select("revenue_rank", "advertiser", "revenue_share"), expected
    )


def test_tier_uses_cumulative_share_of_higher_ranked_advertisers(answer):
    result_df = answer(
        "advertiser_concentration", ledger_history=ADVERTISER_SPEND_ROWS
    ).drop("revenue")
    assert_rows(
        result_df, zip("abcdE", range(1, 6), [0.8, 0.95, 0.97, 0.99, 1], "ABCCC")
    )


def test_retention_counts_advertisers_returning_after_inactive_month(answer):
    activity = [("a", "2023-11-30"), ("b", "2023-11-01"), ("a", "2024-01-01")]
    result_df = answer(
        "advertiser_retention",
        ledger_history=[ledger_row(advertiser=n, event_date=d) for n, d in activity],
    )
    assert_rows(
        result_df, [("2023-11-01", 0, 2, 2, 1, 2), ("2023-11-01", 2, 1, 2, 0.5, 1)]
    )


def test_site_normalization_ignores_scheme_port_and_case(answer):
    events = [
        event(event="pageView", url="HTTPS://www.A.example:8/x"),
        event(url="a.example?q"),
        event(url="a.example#"),
    ]
    result_df = answer("site_page_rpm", ad_events=[*events, event(url="/path")])
    assert_rows(
        result_df,
        [
            (TODAY, "org", "a.example", 1, 2, 0.002, 2, 2),
            (TODAY, "org", None, 0, 1, 0.001, None, None),
        ],
    )


def test_session_landing_page_is_earliest_non_empty_url(answer):
    pages = [("07:00", ""), ("08:00", "b"), ("08:00", "a"), ("08:10", "A")]
    page_views = [
        event(event="pageView", sessionid="ABC", event_ts=today_at(time), url=url)
        for time, url in pages
    ]
    tables = {
        "ad_events": [*page_views, gam_event(), event()],
        "gam_data_transfer": [actual(), actual(cpm_usd=2)],
    }
    assert_rows(
        answer("session_revenue", **tables),
        [("org", "abc", today_at("07:00"), today_at("08:30"), 4, 1, "a", 0.001, 0.003)],
    )


def test_funnel_requires_ordered_steps_and_allows_equal_timestamps(answer):
    minutes_by_session = {
        "at once": (1, 1, 1),
        "ad too early": (1, 3, 2),
        "embed too early": (2, 1, 3),
    }
    events = [
        event(
            sessionid=session,
            event=event_type,
            media_type="video",
            event_ts=today_at(f"08:0{minute}"),
        )
        for session, step_minutes in minutes_by_session.items()
        for event_type, minute in zip(
            ("pageView", "videoEmbed", "served"), step_minutes
        )
    ]
    assert_rows(answer("video_funnel", ad_events=events), [("org", 3, 2, 1, 0.5)])


def test_organizations_are_grouped_transitively_by_shared_hosts(answer):
    sites = [
        ("c", "x.example"),
        ("b", "www.x.example"),
        ("b", "y.example"),
        ("a", "y.example/p"),
        ("d", "m.y.example"),
    ]
    events = [
        event(organization_id=org, url=url)
        for org, url in [*sites, ("a", None), ("d", None)]
    ]
    expected = [*((org, "a", 3, 2, 0.005) for org in "abc"), ("d", "d", 1, 1, 0.002)]
    assert_rows(answer("property_consolidation", ad_events=events), expected)


def test_percentile_rank_is_rounded_up(answer):
    result_df = answer(
        "cpm_percentiles", ad_events=[event(cpm=price) for price in range(-1, 10)]
    )
    assert_rows(result_df, [("org", None, None, 11, 0, 4, 8, 9)])
