"""DuckDB reference queries for each stream's output after all input is processed. Tests use them as expected results."""

from __future__ import annotations

from adledger.plans.duckdb_sql import (
    ALWAYS,
    HISTORY,
    JUDGED_RECORDS,
    LOAD_FIGURES,
    ON_TIME,
    revenue_sql,
    ledger_after,
    money,
    rollup,
)

STREAM_HOURLY_ROLLUP = rollup()
STREAM_LATE_EVENTS = rollup(ON_TIME)
STREAM_LATE_ACTUALS = ledger_after(rollup("network = 'GAM'"), ALWAYS.gam)
STREAM_PARTNER_REPORTS = ledger_after(rollup(), ALWAYS.partner)
STREAM_DAILY_FEEDS = ledger_after(
    HISTORY,
    lambda ledger: ALWAYS.ssp(ledger, stale="IN (SELECT report_date FROM ssp_report)"),
    lambda ledger: ALWAYS.syndication(
        ledger, stale="IN (SELECT transaction_date FROM syndication_revenue)"
    ),
)
STREAM_RECONCILED_LEDGER = ledger_after(
    rollup(),
    ALWAYS.ssp,
    ALWAYS.syndication,
    lambda ledger: ALWAYS.gam(
        ledger, near="day BETWEEN e.event_date AND e.event_date + 3"
    ),
    ALWAYS.partner,
)

STREAM_SOURCE_INGEST = f"""
    WITH {JUDGED_RECORDS}
    SELECT feed, CAST(received_at AS DATE) AS received_date, {LOAD_FIGURES}
    FROM judged WHERE feed IS DISTINCT FROM 'line_items_mapping' GROUP BY 1, 2"""

STREAM_EVENT_DEDUP = f"""
    SELECT CAST(event_ts AS DATE) AS event_date, CAST(hour(event_ts) AS INTEGER) AS rounded_hour,
           organization_id, event, count(*) AS event_count, {revenue_sql("cpm")} AS revenue
    FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM ad_events) GROUP BY 1, 2, 3, 4"""

STREAM_GAM_MATCH = f"""
    SELECT lower(sessionid) AS session_key, line_item, organization_id, e.event_ts, cpm, t.event_ts AS actual_ts,
           cpm_usd AS actual_cpm, {money("(CAST(cpm_usd AS DECIMAL(28, 6)) - cpm) * 0.001")} AS adjustment
    FROM ad_events e JOIN gam_data_transfer t ON lower(session_id) = lower(sessionid) AND line_item_id = line_item
    WHERE network = 'GAM' AND abs(epoch_us(t.event_ts) - epoch_us(e.event_ts)) <= 600000000"""

STREAM_VISIT_REVENUE = f"""
    WITH gaps AS (
        SELECT *, lower(sessionid) AS session_key,
               event_ts > lag(event_ts) OVER (PARTITION BY organization_id, lower(sessionid) ORDER BY event_ts)
                          + INTERVAL 1800 SECOND AS opens
        FROM ad_events WHERE sessionid != '')
    SELECT organization_id, session_key, min(event_ts) AS visit_start, max(event_ts) AS visit_end,
           count(*) AS event_count, count(*) FILTER (WHERE event = 'served') AS impressions,
           {revenue_sql("cpm")} AS revenue
    FROM (SELECT *, count(*) FILTER (WHERE opens)
                    OVER (PARTITION BY organization_id, session_key ORDER BY event_ts) AS visit FROM gaps)
    GROUP BY organization_id, session_key, visit"""

STREAM_REVENUE_MONITOR = f"""
    SELECT time_bucket(INTERVAL 15 MINUTE, event_ts) - to_minutes(back) AS window_start,
           nullif(network, '') AS network, count(*) AS impressions, {revenue_sql("cpm")} AS revenue,
           count(*) FILTER (WHERE cpm = 0) AS zero_priced
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM ad_events WHERE event = 'served') GROUP BY 1, 2"""
