"""Models that predict a GAM impression's actual CPM and whether the ad server will report it.

Both use categorical features stored in `traits`, such as "format=video/rtb". Events are pre-aggregated to
weighted rows by feature combination, so the training set stays small regardless of event volume.
Feature hashing fixes the number of coefficients, so no feature is dropped at high cardinality.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from adledger.functions.events import is_gam, session_key
from adledger.functions.text import is_non_empty
from adledger.operators.joins import lookup
from adledger.sources.scratch import materialize

NUM_FEATURES = 2**15

# Input columns for each model.
PRICE_INPUTS = ("cpm", "media_type", "ad_deal_type", "country")
MISS_INPUTS = ("media_type", "ad_deal_type", "session_events", "session_seconds")

FORMAT_EXPR = "lower(concat_ws('/', trim(media_type), trim(ad_deal_type)))"
COUNTRY_EXPR = "lower(trim(country))"


def _traits_column(**expressions: str) -> Column:
    features_sql = ", ".join(
        f"concat('{name}=', coalesce(string({expr}), ''))"
        for name, expr in expressions.items()
    )
    return F.expr(f"array({features_sql}) AS traits")


def _build_feature_hasher() -> HashingTF:
    return HashingTF(
        inputCol="traits", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )


def _build_training_set(samples: DataFrame, *neutral_labels: float) -> DataFrame:
    """Featurize rows of `traits`, `label` and `weight`. Low-weight prior rows allow fitting on empty input."""
    labels = ", ".join(f"{label}D" for label in neutral_labels)
    prior = samples.sparkSession.sql(
        f"SELECT array('prior') AS traits, explode(array({labels})) AS label, 0.01D AS weight"
    )
    return materialize(_build_feature_hasher().transform(samples.unionByName(prior)))


def _fit_logistic_regression(
    df: DataFrame, label_expr: str, reg_param: float
) -> Transformer:
    """Fit a logistic regression on `traits`, using a SQL condition as the label. See `_positive_probability`."""
    samples = df.groupBy("traits", F.expr(f"double({label_expr}) AS label")).agg(
        F.expr("double(count(*)) AS weight")
    )
    classifier = LogisticRegression(
        weightCol="weight", regParam=reg_param, tol=1e-4, predictionCol="likelier"
    )
    return classifier.fit(_build_training_set(samples, 0, 1))


def _positive_probability() -> Column:
    return vector_to_array(col("probability"))[1]


def _price_inputs(impressions: DataFrame) -> DataFrame:
    """Add `traits` and the `base` estimate to correct. A non-positive CPM is uninformative, so `base` defaults to 1."""
    band = (
        "CASE WHEN cpm <= 0 THEN 'none' WHEN cpm < 100 THEN 'usual' ELSE 'extreme' END"
    )
    banded_format = f"concat({band}, '/', {FORMAT_EXPR})"
    segment = f"concat_ws('/', {banded_format}, {COUNTRY_EXPR})"
    traits = _traits_column(
        band=band,
        format=FORMAT_EXPR,
        banded_format=banded_format,
        country=COUNTRY_EXPR,
        segment=segment,
    )
    return impressions.select(
        "*", F.expr("if(cpm > 0, double(cpm), 1D) AS base"), traits
    )


def fit_price_model(impressions: DataFrame) -> PipelineModel:
    """Fit a hurdle model for `actual_cpm`: a paid/unpaid classifier, then per-feature multipliers on the estimate.

    The regression target is each feature combination's median log ratio, which is robust to outliers and suits MAE.
    """
    labeled = _price_inputs(impressions.filter("actual_cpm IS NOT NULL"))
    samples = (
        labeled.filter("actual_cpm > 0")
        .groupBy("traits")
        .agg(
            F.expr("percentile_approx(ln(actual_cpm / base), 0.5, 1000) AS label"),
            F.expr("double(count(*)) AS weight"),
        )
    )
    regressor = LinearRegression(
        weightCol="weight", solver="l-bfgs", regParam=1e-4, tol=1e-4
    )
    stages = [
        _fit_logistic_regression(labeled, "actual_cpm <= 0", 1e-4),
        regressor.fit(_build_training_set(samples, -0.01, 0.01)),
    ]
    return PipelineModel([_build_feature_hasher(), *stages])


def predict_prices(model: PipelineModel, impressions: DataFrame) -> DataFrame:
    """Add a finite `predicted_cpm`, set to 0 when the probability of being unpaid exceeds 0.5."""
    price = when(_positive_probability() > 0.5, 0.0).otherwise(
        F.expr("base * exp(prediction)")
    )
    return model.transform(_price_inputs(impressions)).select(
        *impressions.columns, price.alias("predicted_cpm")
    )


def with_session_activity(events: DataFrame) -> DataFrame:
    """Return GAM events with non-empty join keys, adding session event count and duration as bot indicators."""
    session_stats = events.groupBy(session_key()).agg(
        count("*").alias("session_events"),
        F.expr("bigint(max(event_ts) - min(event_ts)) AS session_seconds"),
    )
    matchable = events.filter(
        is_gam() & is_non_empty("sessionid") & is_non_empty("line_item")
    )
    return lookup(matchable, session_stats, {"session_key": "lower(sessionid)"})


def _miss_traits() -> Column:
    size_bucket = "floor(log2(session_events))"
    gap_bucket = "floor(log(4, 1 + session_seconds / session_events))"
    return _traits_column(
        format=FORMAT_EXPR,
        size=size_bucket,
        pace=f"concat(least(floor({size_bucket} / 2), 3), '/', least({gap_bucket}, 3))",
    )


def fit_miss_model(impressions: DataFrame) -> PipelineModel:
    """Fit a logistic regression that predicts `unmatched` for rows from `with_session_activity`."""
    return PipelineModel(
        [
            _build_feature_hasher(),
            _fit_logistic_regression(
                impressions.select("unmatched", _miss_traits()), "unmatched", 1e-3
            ),
        ]
    )


def predict_misses(model: PipelineModel, impressions: DataFrame) -> DataFrame:
    """Add `miss_probability` to rows from `with_session_activity`."""
    predictions = model.transform(impressions.select("*", _miss_traits()))
    return predictions.select(
        *impressions.columns, _positive_probability().alias("miss_probability")
    )
