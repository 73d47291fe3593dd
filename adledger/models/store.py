"""Model persistence in a warehouse. Each save creates a new version, so none is lost or partially overwritten."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.ml import PipelineModel

from adledger.sources.files import FileSystem
from adledger.sources.warehouse import Warehouse

COMPLETION_MARKER = "_COMPLETE"


def save_model(warehouse: Warehouse, name: str, model: PipelineModel) -> None:
    version_dir = warehouse.path(f"models/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}")
    model.save(version_dir)
    FileSystem(warehouse.spark, version_dir).touch(f"{version_dir}/{COMPLETION_MARKER}")


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the latest model version that has a completion marker."""
    model_dir = warehouse.path(f"models/{name}")
    latest_marker = max(
        FileSystem(warehouse.spark, model_dir).matches(
            f"{model_dir}/*/{COMPLETION_MARKER}"
        ),
        default=None,
    )
    if latest_marker is None:
        raise FileNotFoundError(f"no model is stored in {model_dir}")
    return PipelineModel.load(latest_marker.removesuffix(f"/{COMPLETION_MARKER}"))
