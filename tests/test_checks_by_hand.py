"""Quality check tests on small hand-built datasets covering ties and boundary values."""

from __future__ import annotations

from datetime import date

import pytest

from adledger.plans.queries import ledger_build
from adledger.quality.queries import ledger_source_tie_out
from tests.by_hand import TODAY, assert_rows, today_at
from tests.rows import (
    actual,
    event,
    gam_event,
    ledger_row,
    mapping_row,
    partner_event,
    partner_report,
    payment,
    ssp_row,
)

GAM = {
    "ad_events": [
        gam_event(cpm=10),
        gam_event(cpm=2),
        gam_event(sessionid="unmatched"),
        gam_event(line_item=""),
        event(sessionid="elsewhere", line_item="L1"),
    ],
    "gam_data_transfer": [
        *(actual(cpm_usd=price) for price in (4, 4, 1)),
        actual(line_item_id=None),
        actual(session_id="ELSEWHERE"),
        actual(line_item_id="L2"),
        actual(session_id="stranger"),
    ],
}


def test_estimate_error_counts_each_matched_event_once(answer):
    assert_rows(
        answer("gam_estimate_error", **GAM),
        [("org", None, None, 2, 1, 0.012, 0.006, 4, 5)],
    )


def test_match_coverage_separates_unmatched_events_from_missing_join_keys(answer):
    assert_rows(
        answer("gam_match_coverage", **GAM), [(TODAY, "org", 2, 1, 1, 0.5, 0.002)]
    )


def test_duplicate_key_revenue_is_booked_once_per_event(answer):
    assert_rows(
        answer("gam_repeated_keys", **GAM), [("abc", "L1", 3, 2, 2, 0.009, 0.018)]
    )


def test_orphan_actuals_get_first_matching_reason(answer):
    reasons = [
        (None, "no_line_item"),
        ("L1", "other_network"),
        ("L2", "session_only"),
        ("L1", "unknown_session"),
    ]
    assert_rows(
        answer("gam_orphan_actuals", **GAM),
        [(TODAY, *reason, 1, 0.004) for reason in reasons],
    )


def test_discrepancy_of_exactly_ten_percent_is_not_disputed(answer):
    events = [partner_event(paying_entity=name) for name in "abc" * 10] + [
        partner_event(organization_id="outside")
    ]
    reports = [
        partner_report(partner_name=name, impressions=count)
        for name, count in zip("abd", (9, 12, 1))
    ]
    result_df = answer(
        "partner_discrepancy", ad_events=events, demand_partner_reports=reports
    )
    assert_rows(
        result_df.select("partner_name", "status"),
        zip("abcd", ["ok", "dispute", "no_report", "no_events"]),
    )


PARTNER_TABLES = {
    "ad_events": [
        partner_event(paying_entity=name) for name in ("buyer", "Buyer", "", None)
    ]
    + [partner_event(adunit="side")] * 2,
    "demand_partner_reports": [
        partner_report(geo=geo) for geo in ("XA", "", None, "xb")
    ]
    + [partner_report(partner_name="Buyer")],
}


def test_unallocated_revenue_includes_reason(answer):
    assert_rows(
        answer("partner_unallocated_revenue", **PARTNER_TABLES).drop(
            "report_date", "property_code"
        ),
        [
            ("buyer", None, 2, 200, "no_geo"),
            ("buyer", "xb", 1, 100, "no_events"),
            ("Buyer", "xa", 1, 100, "payer_outranked"),
        ],
    )


def test_blank_payer_is_misattributed_but_null_payer_is_not(answer):
    result_df = answer("mixed_payer_groups", **PARTNER_TABLES)
    assert_rows(result_df.select(result_df.columns[11:]), [(3, "buyer", 4, 2, 0.002)])


def test_allocation_audit_reports_rounding_residual(answer):
    expected = (
        TODAY,
        "buyer",
        "org",
        "xa",
        2,
        6,
        0.006,
        99.999999999,
        100,
        1e-9,
        100_000 / 6,
    )
    assert_rows(answer("partner_allocation_audit", **PARTNER_TABLES), [expected])


SSP_TABLES = {
    "ad_events": [
        event(network="HouseSSP", organization_id=name, media_type="banner", cpm=2000)
        for name in "abc"
    ],
    "ssp_report": [
        *(
            ssp_row(
                publisher_id=name,
                site_type="own_site",
                country_code="XAA",
                impressions=1,
                revenue_usd=usd,
            )
            for name, usd in zip("abd", (2, "2.000000001", 2))
        ),
        *(
            ssp_row(publisher_id=name, revenue_usd=usd)
            for name, usd in zip("abcd", (5, 1, -1, 5))
        ),
    ],
    "country_spellings": [
        {"spelling": spelling, "country": "XA"} for spelling in ("xa", "xaa")
    ],
}


def test_own_inventory_check_requires_exact_match(answer):
    result_df = answer("ssp_own_inventory_check", **SSP_TABLES).select(
        "publisher_id", "status"
    )
    assert_rows(
        result_df, zip("abcd", ["equal", "different", "no_report", "no_events"])
    )


def test_double_counted_revenue_is_smaller_amount_floored_at_zero(answer):
    assert_rows(
        answer("ssp_double_count_check", **SSP_TABLES).select(
            "publisher_id", "revenue_at_risk"
        ),
        zip("abc", [2, 1, 0]),
    )


def test_syndication_total_check_reports_every_row_off_by_one_billionth(answer):
    payments = [payment(total_revenue="2.999999999")] * 2 + [
        payment(revenue_share=-1, total_revenue=0)
    ]
    result_df = answer("syndication_total_check", syndication_revenue=payments)
    assert_rows(result_df, [(TODAY, "portal", "org", 1, 2, 2.999999999, -1e-9)] * 2)


def test_duplicate_count_excludes_first_occurrence(answer):
    events = [event(), event(), event(received_at=today_at("12:00")), event(adunit="")]
    result_df = answer("repeated_feed_rows", ad_events=events, ssp_report=[ssp_row()])
    assert_rows(
        result_df,
        [("ad_events", TODAY, 4, 2, 0.004, 0.002), ("ssp_report", TODAY, 1, 0, 5, 0)],
    )


ARRIVAL_TABLES = {
    "gam_data_transfer": [
        actual(received_at=today_at(time)) for time in ("16:30", "16:30:01")
    ],
    "demand_partner_reports": [
        partner_report(received_at=time)
        for time in ("2024-01-16 09:00", "2024-01-18 23:59:59", "2024-01-19 00:00")
    ],
}


def test_row_is_late_after_deadline_and_missed_after_three_days(answer):
    assert_rows(
        answer("feed_arrival_deadlines", **ARRIVAL_TABLES),
        [
            ("gam_data_transfer", TODAY, 2, 1, 0, today_at("16:30:01"), 0),
            ("demand_partner_reports", TODAY, 3, 2, 1, "2024-01-19 00:00:00", 100),
        ],
    )


def test_longer_lookback_reduces_missed_revenue(answer):
    result_df = answer("feed_lookback_loss", **ARRIVAL_TABLES).filter(
        "feed = 'demand_partner_reports'"
    )
    assert_rows(
        result_df.select("lookback_days", "missed_revenue"),
        [(1, 200), (2, 200), (3, 100), (5, 0), (7, 0)],
    )


def test_open_report_gap_extends_to_latest_table_date(answer):
    report_days = [("a", 10), ("a", 13), ("b", 14), ("b", 15)]
    result_df = answer(
        "missing_report_days",
        ssp_report=[
            ssp_row(publisher_id=n, report_date=f"2024-01-{d}") for n, d in report_days
        ],
    )
    expected = [("2024-01-11", "2024-01-12", 2, False), ("2024-01-14", TODAY, 2, True)]
    assert_rows(result_df, [("ssp_report", "HouseSSP", "a", *gap) for gap in expected])


def test_column_profile_counts_code_points_and_breaks_ties_by_value(answer):
    events = [
        event(adunit=unit) for unit in (None, "", "", "", "b", "b", "B", "B", "😀é")
    ]
    result_df = answer("event_column_profile", ad_events=events).filter(
        "column_name IN ('adunit', 'url')"
    )
    assert_rows(
        result_df,
        [
            (TODAY, "adunit", 9, 1, 3, 3, 2, "B", 2),
            (TODAY, "url", 9, 9, 0, 0, 0, None, 0),
        ],
    )


def test_event_arriving_exactly_at_window_close_is_missed(answer):
    result_df = answer(
        "late_event_loss",
        ad_events=[event(event_ts=today_at("23:30"), received_at="2024-01-16 01:00")],
    )
    missed = (1, 1, 0.001, 0)
    at_midnight = (1, 0, 0, 1)
    assert_rows(
        result_df,
        [
            (TODAY, hours, *(missed if hours <= 2 else at_midnight))
            for hours in (1, 2, 4, 8, 24)
        ],
    )


def test_unmapped_line_items_use_exact_match_and_are_ranked(answer):
    events = [event(line_item=item) for item in ("7", "7 ", "07", "", None, "9")] + [
        event(line_item="9", organization_id="b")
    ]
    result_df = answer(
        "unmapped_line_items",
        ad_events=events,
        line_items_mapping=[mapping_row("7", "A")],
    )
    assert_rows(
        result_df.select("line_item", "organizations", "priority"),
        [("9", 2, 1), ("07", 1, 2), ("7 ", 1, 3)],
    )


def test_duplicate_grain_check_treats_blank_as_null_and_ignores_daily_rows(answer):
    rows = [
        ledger_row(),
        ledger_row(),
        ledger_row(adunit=""),
        *[ledger_row(rounded_hour=None)] * 2,
    ]
    result_df = answer("ledger_repeated_grain", ledger_history=rows)
    assert_rows(result_df.select(result_df.columns[13:]), [(3, 2, 3, 3)])


@pytest.mark.parametrize(("first", "last"), [(7, 16), (13, 14)])
def test_fresh_build_reconciles_over_any_range_and_late_event_flags_only_its_date(
    spark, sources_of, first, last
):
    events = [gam_event(event_ts=f"2024-01-{day}") for day in range(12, 16)]
    actuals = [actual(event_ts=f"2024-01-{day:02}") for day in range(7, 18)]
    ledger_rows = (
        ledger_build(
            spark, sources_of(ad_events=events, gam_data_transfer=actuals).root
        )
        .toArrow()
        .to_pylist()
    )
    updated_sources = sources_of(
        ad_events=[*events, events[1]],
        gam_data_transfer=actuals,
        ledger_history=ledger_rows,
    )
    result_df = ledger_source_tie_out(
        spark,
        updated_sources.root,
        first=date(2024, 1, first),
        last=date(2024, 1, last),
    )
    assert_rows(
        result_df.filter("NOT ties_out"),
        [("2024-01-13", "gam", 1, 2, 0.016, 0.032, 0.016, False)],
    )
