from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.readwriter import DataFrameWriter


@pytest.fixture(scope="session")
def samples(data_dir: Path) -> Path:
    return data_dir / "sf0.01"


@pytest.fixture
def written_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plan of every intermediate table written during the test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(
        writer: DataFrameWriter, *args: object, **options: object
    ) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans
