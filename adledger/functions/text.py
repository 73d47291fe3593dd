"""Empty string handling, URL parsing and normalization of values across feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    lit,
    lower,
    nullif,
    regexp_extract,
    substring_index,
)

from adledger.vocabulary import BANNER, DISPLAY


def blank_to_null(text: Column | str) -> Column:
    """Convert empty strings to null, because trackers send both to mean "not set"."""
    return nullif(text, lit(""))


def blanks_to_null(*col_names: str) -> list[Column]:
    """Convert empty strings to null in the given columns, preserving their names."""
    return [expr(f"nullif({col_name}, '') AS {col_name}") for col_name in col_names]


def is_non_empty(col_name: str) -> Column:
    """Match strings that are neither null nor empty. The result is never null, so it is safe to negate."""
    return expr(f"{col_name} IS NOT NULL AND {col_name} != ''")


def url_domain(url: Column | str) -> Column:
    """Extract the domain used by the ledger: the URL up to its first '/'.

    Tracked URLs normally have no scheme. A URL with one yields 'https:', which the quality gate reports.
    """
    return blank_to_null(substring_index(url, "/", 1))


def url_host(url: Column | str) -> Column:
    """Extract the lowercase host, stripping the scheme, port and one leading 'www.'; null if empty."""
    return blank_to_null(
        regexp_extract(lower(url), r"^(?:https?://)?(?:www\.)?([^/?#:]*)", 1)
    )


def url_page(url: Column | str) -> Column:
    """Strip the query string and fragment from a URL; null if the result is empty."""
    return blank_to_null(substring_index(substring_index(url, "?", 1), "#", 1))


def ad_format(media_type_col: str = "media_type") -> Column:
    """Map an event's media type to the SSP report's ad format, where banners are called 'display'."""
    return expr(f"if({media_type_col} = '{BANNER}', '{DISPLAY}', {media_type_col})")
