"""Compare approximate reports with exact counts, on data large enough to put the sketches in estimation mode."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import combinations

import pytest

from adledger.reports import prices, reach
from adledger.sources.schemas import AD_EVENTS, MAPPING
from tests.compare import row_counts
from tests.rows import event, create_df, mapping_row

ADVERTISERS = {f"L{number}": f"advertiser {number}" for number in range(24)} | {
    "L24": "",
    "L25": "advertiser 0",
}


@pytest.fixture(scope="module")
def events(spark):
    """Generate skewed events in which a third of the rows share one organization, line item and page."""

    def hash_bucket_expr(seed: int, num_buckets: int) -> str:
        return f"pmod(xxhash64(id, {seed}), {num_buckets})"

    return spark.range(0, 150_000, numPartitions=4).selectExpr(
        f"TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(array(0, 1, 2, 6, 7, 9)[int({hash_bucket_expr(1, 6)})]) AS event_ts",
        "if(id % 11 = 0, 'pageView', 'served') AS event",
        f"if(id % 3 = 0, 'big', concat('org', {hash_bucket_expr(2, 5)})) AS organization_id",
        f"CASE id % 50 WHEN 1 THEN NULL WHEN 2 THEN '' ELSE concat(if(id % 2 = 0, 'S', 's'), {hash_bucket_expr(3, 60_000)}) END"
        " AS sessionid",
        f"concat('L', if(id % 3 = 0, 0, {hash_bucket_expr(4, 27)})) AS line_item",
        "CASE id % 3 WHEN 0 THEN 'hot?x' WHEN 1 THEN concat('rare', id) "
        f"ELSE concat('page', int(1000 * pow({hash_bucket_expr(5, 10_000)} / 10000, 2)), '#top') END AS url",
        "array('GAM', '', NULL)[int(id % 3)] AS network",
        "'banner' AS media_type",
        f"CAST({hash_bucket_expr(6, 10**7)} / 1e5 - 1 AS DECIMAL(18,6)) AS cpm",
    )


@pytest.fixture(scope="module")
def rows(events):
    return list(events.toArrow().to_pandas().itertuples())


@pytest.fixture(scope="module")
def mapping(spark):
    return create_df(
        spark, MAPPING, [mapping_row(*pair) for pair in ADVERTISERS.items()]
    )


@pytest.fixture(scope="module")
def advertised(rows) -> dict:
    """Return the (date, session) of each impression, grouped by advertiser."""
    impressions = defaultdict(list)
    for row in rows:
        if row.event == "served" and row.sessionid and ADVERTISERS.get(row.line_item):
            impressions[ADVERTISERS[row.line_item]].append(
                (row.event_ts.date(), row.sessionid.lower())
            )
    return impressions


def assert_counts_close(result_rows: list, sessions_by_key: dict) -> None:
    """Check (key, key, event count, session estimate) rows: counts must be exact, estimates within tolerance."""
    assert {(a, b): event_count for a, b, event_count, _ in result_rows} == {
        key: len(sessions) for key, sessions in sessions_by_key.items()
    }
    for a, b, _, session_estimate in result_rows:
        assert session_estimate == pytest.approx(
            len(set(sessions_by_key[a, b])), rel=0.05, abs=2
        )


def test_session_reach_at_all_four_grouping_levels(events, rows):
    sessions_by_key = defaultdict(list)
    for row in rows:
        for day in (row.event_ts.date(), None) if row.sessionid else ():
            for organization in (row.organization_id, None):
                sessions_by_key[day, organization].append(row.sessionid.lower())
    assert len(set(sessions_by_key[None, None])) > 4 * 2**reach.THETA_BITS
    assert_counts_close(reach.session_reach(events).collect(), sessions_by_key)


def test_session_reach_ignores_duplicates_case_and_order(events):
    duplicated_df = events.union(events.where("cpm > 50"))
    uppercased_df = duplicated_df.selectExpr(
        "event_ts", "organization_id", "upper(sessionid) AS sessionid"
    ).repartition(3)
    baseline, variant = (
        row_counts(reach.session_reach(df).drop("event_count"))
        for df in (events, uppercased_df)
    )
    assert baseline == variant


def test_rolling_reach_from_stored_sketches(events, mapping, advertised, target):
    sessions_by_key = {
        (advertiser, window_end): [
            session
            for day, session in impressions
            if window_end - timedelta(days=6) <= day <= window_end
        ]
        for advertiser, impressions in advertised.items()
        for window_end in {day for day, _ in impressions}
    }
    sketches_df = target.store(
        reach.DAILY_REACH, reach.daily_reach(events, mapping)
    ).read()
    assert (
        sketches_df.selectExpr("max(length(sessions))").first()[0]
        < 2**reach.HLL_BITS + 100
    )
    assert_counts_close(reach.rolling_reach(sketches_df).collect(), sessions_by_key)


def test_session_overlap_of_top_twenty_advertisers(events, mapping, advertised):
    top_advertisers = sorted(
        sorted(advertised, key=lambda name: (-len(advertised[name]), name))[:20]
    )
    sessions = {
        name: {session for _, session in advertised[name]} for name in top_advertisers
    }
    result_rows = reach.advertiser_overlap(events, mapping).collect()
    assert sorted((a, b) for a, b, *_ in result_rows) == list(
        combinations(top_advertisers, 2)
    )
    for a, b, union_size, intersection_size in result_rows:
        tolerance = 0.05 * len(sessions[a] | sessions[b])
        assert abs(union_size - len(sessions[a] | sessions[b])) <= tolerance
        assert abs(intersection_size - len(sessions[a] & sessions[b])) <= tolerance


def test_quantiles_are_observed_prices_within_rank_error(events, rows):
    prices_by_key = defaultdict(list)
    for row in rows:
        if row.event == "served":
            prices_by_key[row.event_ts.date(), row.network or None].append(row.cpm)
    result_rows = prices.approximate_quantiles(events).collect()
    assert len(result_rows) == len(prices_by_key)
    for day, network, _, impressions, *quantiles in result_rows:
        sorted_prices = sorted(prices_by_key[day, network])
        assert impressions == len(sorted_prices)
        for probability, price in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                abs(sorted_prices.index(price) + 1 - probability * impressions)
                <= 0.002 * impressions + 1
            )


@pytest.mark.parametrize("tasks", [1, 4])
def test_finds_frequent_pages_when_cardinality_exceeds_sketch_capacity(
    events, rows, settings, tasks
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    exact_counts = Counter(
        row.url.split("?")[0].split("#")[0] for row in rows if row.event == "served"
    )
    estimates = dict(reach.find_frequent_pages(events.coalesce(tasks)).collect())
    total = exact_counts.total()
    assert len(exact_counts) > 2**15
    assert {
        page for page, count in exact_counts.items() if count >= total / 1000
    } <= set(estimates)
    for page, estimate in estimates.items():
        assert exact_counts[page] >= total / 2000
        assert abs(estimate - exact_counts[page]) <= total / 2000


@pytest.mark.parametrize("lone", [[], [event(sessionid="", url="?", line_item="L1")]])
def test_sketch_reports_are_empty_without_usable_events(spark, mapping, lone):
    events = create_df(spark, AD_EVENTS, lone)
    results = [
        reach.session_reach(events),
        reach.advertiser_overlap(events, mapping),
        reach.find_frequent_pages(events),
    ]
    assert [result.collect() for result in results] == [[], [], []]


def test_quantiles_of_eighteen_digit_prices_are_exact(spark):
    low = Decimal("123456789012.345678")
    high = Decimal("999999999999.999999")
    result_df = prices.approximate_quantiles(
        create_df(spark, AD_EVENTS, [event(cpm=cpm) for cpm in (-high, low, high)])
    )
    assert list(row_counts(result_df.select("p50", "p99"))) == [(low, high)]
