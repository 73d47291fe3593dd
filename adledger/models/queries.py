"""Queries that fit models on a folder of tables without modifying the input.

Fitted models are saved to `output`, which defaults to a new folder under `spark.checkpoint.dir`.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from adledger.functions.times import timestamp_lit
from adledger.models import calibration, forecast, impressions, segments, traffic
from adledger.models.store import save_model
from adledger.operators.gam import price_gam_events
from adledger.sources.frames import create_local_df
from adledger.sources.schemas import AD_EVENTS, GAM_TRANSFER, LEDGER, PARTNER_REPORTS
from adledger.sources.scratch import materialize
from adledger.sources.warehouse import Warehouse, read_tables

# Train/test cutoff: train on impressions before this timestamp and predict the rest.
TRAINED_UNTIL = datetime(2024, 1, 14)
IMPRESSION = ("event_ts", "organization_id", "sessionid", "line_item")

PRICE_MODEL = "actual_cpm"
MISS_MODEL = "missing_actual"


def actual_cpm_model(
    spark: SparkSession,
    folder: str,
    *,
    trained_until: datetime = TRAINED_UNTIL,
    output: str | None = None,
) -> DataFrame:
    """Return held-out GAM impressions with their predicted CPM and, where available, actual CPM."""
    priced = price_gam_events(
        *read_tables(spark, folder, AD_EVENTS, GAM_TRANSFER), "mean"
    )
    priced = materialize(
        priced.select(*IMPRESSION, *impressions.PRICE_INPUTS, "actual_cpm")
    )
    is_train = col("event_ts") < timestamp_lit(trained_until)
    model = impressions.fit_price_model(priced.filter(is_train))
    save_model(Warehouse.for_output(spark, output), PRICE_MODEL, model)
    predictions = impressions.predict_prices(model, priced.filter(~is_train))
    return predictions.select(*IMPRESSION, "cpm", "actual_cpm", "predicted_cpm")


def missing_actual_model(
    spark: SparkSession,
    folder: str,
    *,
    trained_until: datetime = TRAINED_UNTIL,
    output: str | None = None,
) -> DataFrame:
    """Return held-out GAM impressions with the probability of a missing actual price and the true label."""
    events, transfer = read_tables(spark, folder, AD_EVENTS, GAM_TRANSFER)
    priced = price_gam_events(
        impressions.with_session_activity(events), transfer, "sum"
    )
    is_unmatched = isnull("actual_cpm").alias("unmatched")
    labeled = materialize(
        priced.select(*IMPRESSION, *impressions.MISS_INPUTS, is_unmatched)
    )
    is_train = col("event_ts") < timestamp_lit(trained_until)
    model = impressions.fit_miss_model(labeled.filter(is_train))
    save_model(Warehouse.for_output(spark, output), MISS_MODEL, model)
    predictions = impressions.predict_misses(model, labeled.filter(~is_train))
    return predictions.select(*IMPRESSION, "unmatched", "miss_probability")


def revenue_forecast(
    spark: SparkSession,
    folder: str,
    *,
    last_known: date = date(2023, 12, 23),
    history_days: int = forecast.HISTORY_DAYS,
) -> DataFrame:
    """Return forecast and actual daily revenue per organization for the two weeks after `last_known`."""
    return forecast.backtest(
        *read_tables(spark, folder, LEDGER), last_known, history_days=history_days
    )


def publisher_segments(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Return each organization's video, direct, GAM and SSP shares and assign it to one of four segments."""
    shares = materialize(
        segments.monetization_shares(*read_tables(spark, folder, LEDGER))
    )
    centers = segments.fit_centers(shares)
    center_rows = [(segment_id, *center) for segment_id, center in enumerate(centers)]
    spec = segments.SEGMENT_CENTERS
    Warehouse.for_output(spark, output).store(
        spec, create_local_df(spark, center_rows, spec.schema)
    )
    return segments.assign_segments(shares, centers)


def partner_estimate_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Return calibration factors per partner and country for correcting estimates that have no report."""
    totals = calibration.matched_totals(
        *read_tables(spark, folder, AD_EVENTS, PARTNER_REPORTS)
    )
    return calibration.calibrate(totals)


def invalid_traffic_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each session with its bot score, triggered signals and revenue at risk."""
    session_metrics = traffic.session_behavior(
        *read_tables(spark, folder, AD_EVENTS, GAM_TRANSFER)
    )
    return traffic.score_sessions(session_metrics)
