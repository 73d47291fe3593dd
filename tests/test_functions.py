from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import col, struct

from adledger.functions import money, text, times
from adledger.periods import (
    HourWindow,
    date_range,
    expand_dates,
    first_retained_date,
    get_lookback_dates,
)
from adledger.sources.frames import create_local_df


def evaluate_column(spark, schema: str, rows: list[tuple], column) -> list:
    return [
        value
        for (value,) in create_local_df(spark, rows, schema).select(column).collect()
    ]


def test_extracts_domain_host_and_page_from_url(spark):
    cases = {
        "a.example/x/y": ("a.example", "a.example", "a.example/x/y"),
        "a.example": ("a.example", "a.example", "a.example"),
        "HTTPS://WWW.A.example:8443/x?q#f": (
            "HTTPS:",
            "a.example",
            "HTTPS://WWW.A.example:8443/x",
        ),
        "www.www.a.example#x?y": (
            "www.www.a.example#x?y",
            "www.a.example",
            "www.www.a.example",
        ),
        "/x": (None, None, "/x"),
        "?q": ("?q", None, None),
        "": (None, None, None),
        None: (None, None, None),
    }
    parts = struct(text.url_domain("url"), text.url_host("url"), text.url_page("url"))
    assert evaluate_column(
        spark, "url string", [(url,) for url in cases], parts
    ) == list(cases.values())


def test_pro_rata_is_exact_at_any_magnitude(spark):
    rng = Random(0)
    cases = [
        (100 * 10**9, 1, 3),
        (-100 * 10**9, 1, 3),
        (10**28 - 1, 999_999_998, 999_999_999),
        (1, 0, 5),
    ]
    for _ in range(300):
        total = rng.randrange(1, 10 ** rng.randrange(1, 13))
        cases.append(
            (rng.randrange(-(10**20), 10**20), rng.randrange(total + 1), total)
        )
    rows = [(Decimal(f"{nanos}e-9"), weight, total) for nanos, weight, total in cases]
    shares = evaluate_column(
        spark,
        "a decimal(28,9), w bigint, t bigint",
        rows,
        money.pro_rata("a", "w", "t"),
    )
    assert shares == [
        Decimal(f"{int(Fraction(nanos * weight, total))}e-9")
        for nanos, weight, total in cases
    ]


def test_pro_rata_returns_null_for_zero_total(spark):
    share = money.pro_rata("a", "w", "t")
    assert evaluate_column(
        spark, "a decimal(28,9), w bigint, t bigint", [(Decimal(1), 0, 0)], share
    ) == [None]


def test_mean_price_rounds_once_half_away_from_zero(spark):
    cases = {
        ("0.000003", 2): "0.000002",
        ("-0.000003", 2): "-0.000002",
        ("1", 3): "0.333333",
        ("0.499999", 1_000_000): "0",
        ("1999999999999.999998", 2): "999999999999.999999",
    }
    rows = [(Decimal(total), count) for total, count in cases]
    means = evaluate_column(
        spark, "s decimal(28,6), n bigint", rows, money.mean_price("s", "n")
    )
    assert means == [Decimal(mean) for mean in cases.values()]


def test_time_arithmetic_ignores_session_time_zone(spark):
    dst_gap_ts = datetime(2024, 3, 10, 2, 59, 59, 999999)
    rows = [(dst_gap_ts,), (dst_gap_ts + timedelta(microseconds=1),)]
    hour_starts = evaluate_column(
        spark, "ts timestamp_ntz", rows, times.hour_start("ts")
    )
    first_bucket, second_bucket = evaluate_column(
        spark,
        "ts timestamp_ntz",
        rows,
        times.time_bucket(col("ts"), timedelta(hours=1)),
    )
    assert hour_starts == [datetime(2024, 3, 10, 2), datetime(2024, 3, 10, 3)]
    assert second_bucket == first_bucket + 1


def test_on_dates_matches_full_days_and_excludes_gaps(spark):
    timestamps = [
        datetime(2024, 1, day) - timedelta(microseconds=offset)
        for day in (1, 3, 5, 6)
        for offset in (1, 0)
    ]
    filter_dates = [date(2024, 1, 5), date(2024, 1, 1), date(2024, 1, 2)]
    matches = evaluate_column(
        spark,
        "ts timestamp_ntz",
        [(ts,) for ts in timestamps],
        times.on_dates(col("ts"), filter_dates),
    )
    assert matches == [ts.date() in filter_dates for ts in timestamps]


def test_timestamp_lit_rejects_timezone_aware_datetime(spark):
    with pytest.raises(ValueError, match="time zone"):
        times.timestamp_lit(datetime(2024, 1, 1, tzinfo=UTC))


def test_periods():
    day = date(2024, 1, 15)
    assert get_lookback_dates(day) == [
        date(2024, 1, day_of_month) for day_of_month in (12, 13, 14, 15)
    ]
    assert expand_dates([day], 1) == [
        date(2024, 1, day_of_month) for day_of_month in (14, 15, 16)
    ]
    assert expand_dates([date.max], 1) == [date(9999, 12, 30), date.max]
    assert first_retained_date(day) == date(2023, 11, 17)
    assert HourWindow.ending_with(day, 8) == HourWindow(
        datetime(2024, 1, 15, 7), datetime(2024, 1, 15, 9)
    )
    assert (
        HourWindow.ending_with(day, 0).dates
        == HourWindow.ending_with(day, 23).dates
        == [day]
    )
    assert HourWindow.ending_with(day, 0, cross_midnight=True).dates == [
        date(2024, 1, 14),
        day,
    ]
    with pytest.raises(ValueError, match="before it starts"):
        date_range(day, date(2024, 1, 1))
