"""Query registry. A query is a public function defined in a package's `queries` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from adledger.models import queries as models
from adledger.plans import queries as plans
from adledger.quality import queries as quality
from adledger.reports import queries as reports
from adledger.streaming import queries as streaming


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries by name. Each takes a SparkSession and a folder of tables, and may take keyword options."""
    return {
        name: function
        for module in (plans, quality, reports, streaming, models)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
