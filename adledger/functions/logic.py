"""Helpers for SQL three-valued logic (true, false, null)."""

from __future__ import annotations

from pyspark.sql import Column


def is_not_true(condition: Column) -> Column:
    """Return the null-safe negation. Unlike `~condition`, this is true when the condition is null."""
    return ~condition.eqNullSafe(True)
