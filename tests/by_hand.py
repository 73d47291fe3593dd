"""Helpers for checking a named query on small inputs against results calculated by hand from its rules."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame

from tests.compare import row_counts

TODAY = "2024-01-15"
MONTH = "2024-01-01"


def today_at(time_of_day: str) -> str:
    """Return a timestamp string on `TODAY` for a time given as HH:MM or HH:MM:SS."""
    return f"{TODAY} {time_of_day}:00"[:19]


def _normalize_value(value: object) -> object:
    if isinstance(value, Decimal | float):
        return round(float(value), 10)
    return str(value) if isinstance(value, date) else value


def assert_rows(actual_df: DataFrame, expected_rows: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order. Give dates and timestamps as ISO strings and amounts as numbers."""
    actual, expected = (
        Counter(tuple(map(_normalize_value, row)) for row in rows)
        for rows in (row_counts(actual_df).elements(), expected_rows)
    )
    assert actual == expected
