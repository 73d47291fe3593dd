"""Cluster organizations by monetization mix for peer comparison."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr
from pyspark.sql.types import DoubleType

from adledger.functions.events import is_impression
from adledger.functions.money import ratio, sum_where
from adledger.session import run_concurrently
from adledger.sources.schemas import INT, TableSpec, required
from adledger.vocabulary import DIRECT, GAM, HOUSE_SSP, VIDEO

# Maps each impression share column to the SQL predicate for its numerator.
SHARE_CONDITIONS = {
    "video_share": f"media_type = '{VIDEO}'",
    "direct_share": f"ad_deal_type = '{DIRECT}'",
    "gam_share": f"network = '{GAM}'",
    "ssp_share": f"network = '{HOUSE_SSP}'",
}
SEGMENT_CENTERS = TableSpec(
    "segment_centers",
    (
        required("segment", INT),
        *(required(name, DoubleType()) for name in SHARE_CONDITIONS),
    ),
)

Center = tuple[float, ...]


def monetization_shares(ledger: DataFrame) -> DataFrame:
    """Compute the impression shares defined in `SHARE_CONDITIONS` for each organization."""
    shares = [
        ratio(sum_where("event_count", expr(condition)), F.sum("event_count")).alias(
            name
        )
        for name, condition in SHARE_CONDITIONS.items()
    ]
    return (
        ledger.filter(is_impression())
        .filter("event_count > 0")
        .groupBy("organization_id")
        .agg(*shares)
    )


def fit_centers(
    shares: DataFrame, num_segments: int = 4, num_runs: int = 3
) -> list[Center]:
    """Return the cluster centers of the lowest-cost k-means run, in ascending order. Checkpoint `shares` first."""
    distinct_points = shares.select(*SHARE_CONDITIONS).distinct().take(num_segments + 1)
    if len(distinct_points) <= num_segments:
        return sorted(map(tuple, distinct_points))
    features = shares.select(
        array_to_vector(array(*SHARE_CONDITIONS)).alias("features")
    )
    fit_tasks = [
        partial(KMeans(k=num_segments, initSteps=num_segments, seed=seed).fit, features)
        for seed in range(num_runs)
    ]
    best_model = min(
        run_concurrently(shares.sparkSession, fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return sorted(tuple(map(float, center)) for center in best_model.clusterCenters())


def assign_segments(shares: DataFrame, centers: list[Center]) -> DataFrame:
    """Add `segment`, the index of the nearest cluster center."""
    squared_distances = [
        " + ".join(
            f"pow({name} - {value!r}D, 2)"
            for name, value in zip(SHARE_CONDITIONS, center)
        )
        for center in centers
    ]
    distance_array = f"array({', '.join(squared_distances) or '0D'})"
    return shares.selectExpr(
        "*",
        f"int(array_position({distance_array}, array_min({distance_array})) - 1) AS segment",
    )
