"""Traffic classification predicates and keys derived from events.

Predicates on `event` and `network` apply to both events and ledger rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from adledger.functions.logic import is_not_true
from adledger.functions.times import hour_start, interval_lit
from adledger.periods import HOUR, REFRESH_WINDOW_HOURS
from adledger.vocabulary import GAM, HOUSE_SSP, PAGE_VIEW, SERVED


def is_impression() -> Column:
    """Match ad impressions."""
    return expr(f"event = '{SERVED}'")


def is_page_view() -> Column:
    return expr(f"event = '{PAGE_VIEW}'")


def is_gam() -> Column:
    """Match GAM traffic, whose actual price comes from the ad server's data transfer feed."""
    return expr(f"network = '{GAM}'")


def is_ssp_impression() -> Column:
    """Match impressions won by the in-house SSP, whose price is already final."""
    return expr(f"event = '{SERVED}' AND network = '{HOUSE_SSP}'")


def is_partner_impression() -> Column:
    """Match impressions on a named partner network, whose actual price comes only from the partner's daily report."""
    return expr(f"event = '{SERVED}' AND network NOT IN ('', '{GAM}', '{HOUSE_SSP}')")


def is_never_repriced() -> Column:
    """Match rows that keep their original price: everything except GAM traffic and partner impressions."""
    return is_not_true(is_gam() | is_partner_impression())


def is_late(refresh_window_hours: int = REFRESH_WINDOW_HOURS) -> Column:
    """Match late-arriving events, received after the refresh window for their hour closed."""
    return col("received_at") >= hour_start("event_ts") + interval_lit(
        refresh_window_hours * HOUR
    )


def event_date(alias: str = "event_date") -> Column:
    return expr(f"to_date(event_ts) AS {alias}")


def event_hour() -> Column:
    """Return the hour of day, truncated rather than rounded: 08:59 is hour 8."""
    return expr("hour(event_ts) AS rounded_hour")


def session_key(session_col: str = "sessionid") -> Column:
    """Lowercase the session ID, since pages send mixed case and the ad server sends lowercase."""
    return expr(f"lower({session_col}) AS session_key")
