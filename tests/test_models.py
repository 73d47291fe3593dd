"""Tests that models are accurate on held-out data and that scores detect injected patterns."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product

import numpy as np
import pandas as pd
import pytest

from adledger.models import calibration, forecast, impressions, queries, segments
from adledger.models.store import load_model
from adledger.reports import root_cause
from adledger.sources.frames import create_local_df
from adledger.sources.schemas import AD_EVENTS, LEDGER
from tests.compare import row_counts
from tests.rows import EVENT_TS, actual, event, create_df, gam_event, ledger_row, values

PAST_TS = datetime(2024, 1, 10)
LAST_OBSERVED_DATE = date(2023, 12, 23)


def table(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def absolute_error(predicted: pd.Series, observed: pd.Series) -> float:
    return (predicted.astype(float) - observed.astype(float)).abs().sum()


def test_price_model_outperforms_estimate_on_holdout_dates(spark, data_dir):
    result_pdf = table(
        queries.actual_cpm_model(spark, str(data_dir / "sf0.01"))
    ).dropna(subset="actual_cpm")
    assert len(result_pdf) > 1000
    assert absolute_error(
        result_pdf.predicted_cpm, result_pdf.actual_cpm
    ) < 0.5 * absolute_error(result_pdf.cpm, result_pdf.actual_cpm)


def test_price_model_trains_only_on_historical_data_and_is_saved(
    spark, sources_of, target
):
    media_prices = [("banner", 2, 1), ("video", 10, 30)]
    train_events = [
        gam_event(
            event_ts=PAST_TS, sessionid=media_type, media_type=media_type, cpm=cpm
        )
        for media_type, cpm, _ in media_prices
    ] * 20
    holdout_events = [
        gam_event(sessionid="later", media_type=media_type, cpm=4)
        for media_type, _, _ in media_prices
    ]
    actuals = [
        actual(session_id=media_type, cpm_usd=price)
        for media_type, _, price in media_prices
    ]
    sources = sources_of(
        ad_events=train_events + holdout_events,
        gam_data_transfer=[*actuals, actual(session_id="later", cpm_usd=999)],
    )

    predictions = values(
        queries.actual_cpm_model(spark, sources.root, output=target.root),
        "predicted_cpm",
    )
    assert predictions == pytest.approx([2, 12], rel=0.01)
    saved_model = load_model(target, queries.PRICE_MODEL)
    assert (
        values(
            impressions.predict_prices(
                saved_model, create_df(spark, AD_EVENTS, holdout_events)
            ),
            "predicted_cpm",
        )
        == predictions
    )


def train_and_predict(
    spark, price_counts: list[tuple[str, int, int]], *countries: str
) -> list[float]:
    """Train on (country, actual CPM, event count) tuples and predict each given country's CPM at an estimate of 2."""
    train_df = create_local_df(
        spark, price_counts, "country string, actual_cpm int, events int"
    ).selectExpr(
        "*",
        "explode(sequence(1, events))",
        "2 AS cpm",
        "'banner' AS media_type",
        "'rtb' AS ad_deal_type",
    )
    predictions = dict(
        values(
            impressions.predict_prices(impressions.fit_price_model(train_df), train_df),
            "country",
            "predicted_cpm",
        )
    )
    return [predictions[country] for country in countries]


def test_price_model_fits_dominant_country_among_many_rare_countries(spark):
    price_counts = [("main", 10, 2500), *((f"rare{i}", 2, 1) for i in range(1100))]
    assert train_and_predict(spark, price_counts, "main", "rare7") == pytest.approx(
        [10, 2], rel=0.02
    )


def test_price_model_predicts_zero_for_mostly_zero_cpm_segment(spark):
    price_counts = [
        ("free", 0, 990),
        ("free", 6, 10),
        ("paid", 0, 100),
        ("paid", 6, 900),
    ]
    assert train_and_predict(spark, price_counts, "free", "paid") == pytest.approx(
        [0, 6], rel=0.01
    )


def test_miss_probabilities_meet_auc_and_calibration_thresholds_on_holdout_dates(
    spark, data_dir, target
):
    result_pdf = table(
        queries.missing_actual_model(spark, str(data_dir / "sf0.1"), output=target.root)
    )
    unmatched_count = result_pdf.unmatched.sum()
    matched_count = (~result_pdf.unmatched).sum()
    mann_whitney_u = (
        result_pdf.miss_probability.rank()[result_pdf.unmatched].sum()
        - unmatched_count * (unmatched_count + 1) / 2
    )
    assert mann_whitney_u / (unmatched_count * matched_count) > 0.62
    assert result_pdf.miss_probability.mean() == pytest.approx(
        result_pdf.unmatched.mean(), abs=0.03
    )
    assert load_model(target, queries.MISS_MODEL).stages
    with pytest.raises(FileNotFoundError):
        load_model(target, queries.PRICE_MODEL)


@pytest.mark.parametrize("history", ["awkward", "none", "all matched"])
def test_impression_models_return_valid_predictions_for_edge_cases(
    spark, awkward_dir, sources_of, history
):
    train_events = [gam_event(event_ts=PAST_TS)] if history == "all matched" else []
    sparse_sources = sources_of(
        ad_events=[*train_events, gam_event(cpm=-1, country=None)],
        gam_data_transfer=[actual()],
    )
    source_dir = str(awkward_dir) if history == "awkward" else sparse_sources.root
    prices = table(queries.actual_cpm_model(spark, source_dir)).predicted_cpm
    probabilities = table(
        queries.missing_actual_model(spark, source_dir)
    ).miss_probability
    assert len(prices) and np.isfinite(prices).all() and (prices >= 0).all()
    assert len(probabilities) and probabilities.between(0, 1).all()


def test_forecast_outperforms_per_organization_recent_mean_baseline(spark, data_dir):
    result_pdf = table(queries.revenue_forecast(spark, str(data_dir / "sf0.1")))
    history_pdf = pd.read_parquet(data_dir / "sf0.1" / "ledger_history.parquet").dropna(
        subset="rounded_hour"
    )
    recent_pdf = history_pdf[
        history_pdf.event_date.between(
            LAST_OBSERVED_DATE - timedelta(days=27), LAST_OBSERVED_DATE
        )
    ]
    means = recent_pdf.groupby("organization_id").revenue.sum() / 28
    assert result_pdf.groupby("organization_id").size().to_dict() == dict.fromkeys(
        means.index, 14
    )
    baseline_error = absolute_error(
        result_pdf.organization_id.map(means), result_pdf.actual_revenue
    )
    assert (
        absolute_error(result_pdf.forecast_revenue, result_pdf.actual_revenue)
        < 0.8 * baseline_error
    )


def daily_revenue_rows(
    organization_id: str, revenue_by_days_ago: dict[int, float], **overrides
) -> list[dict]:
    return [
        ledger_row(
            organization_id=organization_id,
            event_date=LAST_OBSERVED_DATE - timedelta(days=days_ago),
            revenue=amount,
            **overrides,
        )
        for days_ago, amount in revenue_by_days_ago.items()
    ]


def test_forecast_follows_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark,
):
    weekly_revenue = {days_ago: 1 + days_ago % 7 for days_ago in range(56)}
    rows = (
        daily_revenue_rows("weekly", {**weekly_revenue, 3: 1000, -2: 500})
        + daily_revenue_rows("new", {0: 4})
        + daily_revenue_rows("negative", {1: -5})
    )
    rows += (
        daily_revenue_rows("silent", {27: 0})
        + daily_revenue_rows("gone", {28: 9})
        + daily_revenue_rows("daily", {0: 9}, rounded_hour=None)
    )
    result_pdf = table(
        forecast.backtest(create_df(spark, LEDGER, rows), LAST_OBSERVED_DATE)
    ).sort_values("event_date")
    assert result_pdf.groupby("organization_id").forecast_revenue.agg(
        list
    ).to_dict() == {
        "weekly": [7, 6, 5, 4, 3, 2, 1] * 2,
        "new": [4] * 14,
        "negative": [0] * 14,
        "silent": [0] * 14,
    }
    assert result_pdf[result_pdf.actual_revenue != 0].actual_revenue.tolist() == [500]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_explain_at_least_half_of_share_variance(
    spark, data_dir, target, scale
):
    result_pdf = table(
        queries.publisher_segments(spark, str(data_dir / scale), output=target.root)
    )
    shares_pdf = result_pdf[list(segments.SHARE_CONDITIONS)]
    within_cluster_sse = (
        ((shares_pdf - shares_pdf.groupby(result_pdf.segment).transform("mean")) ** 2)
        .sum()
        .sum()
    )
    assert (
        within_cluster_sse <= 0.5 * ((shares_pdf - shares_pdf.mean()) ** 2).sum().sum()
    )
    assert (
        set(result_pdf.segment)
        <= set(values(target.read(segments.SEGMENT_CENTERS), "segment"))
        <= {0, 1, 2, 3}
    )


def test_segmentation_handles_fewer_distinct_feature_vectors_than_clusters(
    spark, sources_of
):
    rows = [ledger_row(organization_id=name, media_type="video") for name in "abc"]
    rows += [
        ledger_row(organization_id="c", event_count=3, network="GAM"),
        ledger_row(event_count=0),
    ]
    result_df = queries.publisher_segments(spark, sources_of(ledger_history=rows).root)
    assert sorted(row_counts(result_df)) == [
        ("a", 1, 0, 0, 0, 1),
        ("b", 1, 0, 0, 0, 1),
        ("c", 0.25, 0, 0.75, 0, 0),
    ]


def test_calibrated_estimates_match_every_partner_and_country_total(spark, data_dir):
    result_pdf = table(
        queries.partner_estimate_calibration(spark, str(data_dir / "sf0.01"))
    )
    result_pdf = result_pdf.astype(
        {"estimated_revenue": float, "reported_revenue": float}
    )
    for key_column in calibration.PAIR_KEY:
        totals_pdf = (
            result_pdf.assign(
                corrected=result_pdf.estimated_revenue * result_pdf.factor
            )
            .groupby(key_column)
            .sum()
        )
        assert np.allclose(
            totals_pdf.corrected, totals_pdf.reported_revenue, rtol=1e-9, atol=0
        )


def test_calibration_recovers_known_factors(spark):
    expected_factors = {
        ("p", "x"): 2,
        ("p", "y"): 6,
        ("q", "x"): 1,
        ("q", "y"): 3,
        ("alone", "z"): 7,
    }
    estimates = [Decimal(amount) for amount in (10, 20, 31, 60, 5)]
    rows = [
        (*pair, estimate, estimate * expected_factors[pair])
        for pair, estimate in zip(expected_factors, estimates)
    ]
    schema = "partner_name string, geo string, estimated_revenue decimal(28,9), reported_revenue decimal(28,9)"
    calibrated_df = calibration.calibrate(create_local_df(spark, rows, schema))
    assert {
        (row.partner_name, row.geo): row.factor for row in calibrated_df.collect()
    } == pytest.approx(expected_factors, rel=1e-9)


def test_invalid_traffic_flags_bots_but_not_humans_or_shared_ids(spark, sources_of):
    def make_session_events(
        session_id: str, count: int, interval_seconds: float
    ) -> list[dict]:
        timestamps = [
            EVENT_TS + timedelta(seconds=interval_seconds * step)
            for step in range(count)
        ]
        page_views = [
            event(event="pageView", sessionid=session_id, event_ts=ts, cpm=0)
            for ts in timestamps[::5]
        ]
        return page_views + [
            gam_event(sessionid=session_id, event_ts=ts) for ts in timestamps
        ]

    events = (
        make_session_events("Robot", 300, 1)
        + make_session_events("reader", 120, 40)
        + make_session_events("glance", 3, 0)
    )
    sources = sources_of(
        ad_events=events
        + make_session_events("undefined", 300, 1)
        + make_session_events("", 5, 1),
        gam_data_transfer=[actual(session_id="reader", cpm_usd=2)],
    )
    scored_df = queries.invalid_traffic_sessions(spark, sources.root)
    assert values(
        scored_df, "session_key", "verdict", "revenue", "revenue_at_risk"
    ) == [
        ("glance", "ok", Decimal("0.003"), 0),
        ("reader", "ok", Decimal("0.24"), 0),
        ("robot", "suspect", Decimal("0.3"), Decimal("0.3")),
        ("undefined", "shared_id", Decimal("0.3"), 0),
    ]


def test_root_cause_identifies_injected_changes_and_shares_sum_to_one(spark):
    week_end = date(2024, 1, 6)
    losses = {
        ("a", "GAM", "XA"): 90,
        ("a", "GAM", "XB"): 90,
        ("b", "HeaderBid", "XB"): 70,
    }
    rows = [ledger_row(event_date=week_end - timedelta(days=14), revenue=9999)]
    for segment_key in product("abc", ("GAM", "HeaderBid", None), ("XA", "XB")):
        dimensions = dict(zip(("organization_id", "network", "country"), segment_key))
        rows.append(
            ledger_row(
                **dimensions, event_date=week_end - timedelta(days=7), revenue=100
            )
        )
        rows.append(
            ledger_row(
                **dimensions,
                event_date=week_end,
                revenue=100 - losses.get(segment_key, 1),
            )
        )

    result_df = root_cause.explain_change(create_df(spark, LEDGER, rows), week_end)
    assert values(result_df, "segment_rank", "segment", "revenue_change") == [
        (1, "organization_id=a, network=GAM", -180),
        (2, "organization_id=b, network=HeaderBid, country=XB", -70),
        (3, root_cause.REMAINDER_LABEL, -15),
    ]
    assert sum(values(result_df, "share_of_change")) == pytest.approx(1)
