"""Normalize the country spellings used by feeds to standard country codes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from adledger.operators.joins import lookup


def with_standard_country(df: DataFrame, spellings: DataFrame) -> DataFrame:
    """Add `standard_country`: the code for `country`, ignoring case and surrounding spaces, or null if unknown."""
    country_codes = spellings.selectExpr("spelling", "country AS standard_country")
    return lookup(df, country_codes, {"spelling": "lower(trim(nullif(country, '')))"})
