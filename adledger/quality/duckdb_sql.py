"""DuckDB reference queries over the source tables. Tests compare each quality check's output against them."""

from __future__ import annotations

from adledger.plans.duckdb_sql import (
    ALWAYS,
    BLANKS_AS_NULL,
    DOCUMENTS,
    EXTERNAL,
    GRAIN,
    KNOWN_FEED,
    OPEN_DATES,
    PARTNER_IMPRESSION,
    PAYLOADS,
    TOTALS,
    revenue_sql,
    events_with_grain,
    ledger_after,
    money,
    nanos,
    payload_columns,
    rollup,
    share,
)

_TOTAL = nanos("sum(cpm_usd)")
MEAN_ACTUALS = f"""
    SELECT lower(session_id) AS actual_session, line_item_id,
           CAST(CAST(sign({_TOTAL}) * ((abs({_TOTAL}) // count(*) + 500) // 1000) AS DECIMAL(18, 0)) * 0.000001
                AS DECIMAL(18, 6)) AS actual_cpm
    FROM gam_data_transfer GROUP BY 1, 2"""
PRICED_EVENTS = f"""
    SELECT e.*, actual_cpm FROM ad_events e
    LEFT JOIN ({MEAN_ACTUALS})
      ON actual_session = if(network = 'GAM', lower(sessionid), NULL) AND line_item_id = line_item"""

GAM_ESTIMATE_ERROR = f"""
    SELECT organization_id, nullif(media_type, '') AS media_type, nullif(ad_deal_type, '') AS ad_deal_type,
           count(*) AS matched_events, count(*) FILTER (WHERE cpm > actual_cpm) AS overestimated_events,
           {revenue_sql("cpm")} AS estimated_revenue, {revenue_sql("actual_cpm")} AS actual_revenue,
           avg(abs(CAST(cpm - actual_cpm AS DOUBLE))) AS mean_abs_error,
           sqrt(avg(pow(cpm - actual_cpm, 2))) AS rms_error
    FROM ({PRICED_EVENTS}) WHERE actual_cpm IS NOT NULL GROUP BY 1, 2, 3"""

GAM_MATCH_COVERAGE = f"""
    SELECT CAST(event_ts AS DATE) AS event_date, organization_id,
           count(*) FILTER (WHERE kind = 'matched') AS matched_events,
           count(*) FILTER (WHERE kind = 'unmatched') AS unmatched_events,
           count(*) FILTER (WHERE kind = 'keyless') AS keyless_events,
           matched_events / count(*) AS match_rate, {revenue_sql("cpm", "kind != 'matched'")} AS open_revenue
    FROM (SELECT *, CASE WHEN (sessionid != '' AND line_item != '') IS NOT TRUE THEN 'keyless'
                         WHEN actual_cpm IS NULL THEN 'unmatched' ELSE 'matched' END AS kind
          FROM ({PRICED_EVENTS}) WHERE network = 'GAM')
    GROUP BY 1, 2"""

GAM_REPEATED_KEYS = f"""
    SELECT session_key, line_item_id, transfer_rows, distinct_prices, gam_events, reported_revenue,
           {money("reported_revenue * gam_events")} AS booked_revenue
    FROM (
        SELECT *, (SELECT count(*) FROM ad_events WHERE network = 'GAM' AND lower(sessionid) = t.session_key
                   AND line_item = t.line_item_id) AS gam_events
        FROM (SELECT lower(session_id) AS session_key, line_item_id, count(*) AS transfer_rows,
                     count(DISTINCT cpm_usd) AS distinct_prices, {revenue_sql("cpm_usd")} AS reported_revenue
              FROM gam_data_transfer WHERE line_item_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1) t)"""

_IN_SESSION = "SELECT 1 FROM ad_events WHERE lower(sessionid) = lower(t.session_id)"
GAM_ORPHAN_ACTUALS = f"""
    SELECT event_date, line_item_id, reason, count(*) AS orphan_rows, {revenue_sql("cpm_usd")} AS revenue
    FROM (
        SELECT *, CAST(event_ts AS DATE) AS event_date,
               CASE WHEN line_item_id IS NULL THEN 'no_line_item'
                    WHEN EXISTS ({_IN_SESSION} AND line_item = t.line_item_id) THEN 'other_network'
                    WHEN EXISTS ({_IN_SESSION}) THEN 'session_only' ELSE 'unknown_session' END AS reason
        FROM gam_data_transfer t
        WHERE NOT EXISTS ({_IN_SESSION} AND line_item = t.line_item_id AND network = 'GAM'))
    GROUP BY 1, 2, 3"""

PARTNER_DISCREPANCY = f"""
    SELECT report_date, partner_name, property_code, coalesce(ours, 0) AS own_impressions,
           CAST(coalesce(theirs, 0) AS BIGINT) AS reported_impressions,
           {money("estimate")} AS estimated_revenue, {money("amount")} AS reported_revenue,
           CASE WHEN theirs IS NULL THEN 'no_report' WHEN ours IS NULL THEN 'no_events'
                WHEN 10 * abs(ours - theirs) > ours THEN 'dispute' ELSE 'ok' END AS status
    FROM (SELECT CAST(event_ts AS DATE) AS report_date, paying_entity AS partner_name,
                 organization_id AS property_code, count(*) AS ours, {revenue_sql("cpm")} AS estimate
          FROM ad_events WHERE {PARTNER_IMPRESSION} AND paying_entity != ''
           AND organization_id IN (SELECT property_code FROM demand_partner_reports) GROUP BY 1, 2, 3)
    FULL JOIN (SELECT report_date, partner_name, property_code, sum(impressions) AS theirs,
                      sum(revenue_usd) AS amount
               FROM demand_partner_reports GROUP BY 1, 2, 3) USING (report_date, partner_name, property_code)"""

_GROUP = GRAIN.replace(" event,", "").replace(" advertiser,", "")
_IN_CELL = "event_date = r.report_date AND organization_id = r.property_code AND lower(country) = r.geo"
_CREDITED = f"""
    SELECT *, max(paying_entity) OVER (PARTITION BY {_GROUP}) AS payer
    FROM ({events_with_grain(PARTNER_IMPRESSION)})"""

PARTNER_UNALLOCATED_REVENUE = f"""
    WITH shown AS ({_CREDITED})
    SELECT *, CASE WHEN geo IS NULL THEN 'no_geo'
                   WHEN EXISTS (SELECT 1 FROM shown WHERE {_IN_CELL} AND paying_entity = r.partner_name)
                   THEN 'payer_outranked' ELSE 'no_events' END AS reason
    FROM (SELECT report_date, partner_name, property_code, nullif(lower(geo), '') AS geo,
                 count(*) AS report_rows, {money("sum(revenue_usd)")} AS revenue
          FROM demand_partner_reports GROUP BY 1, 2, 3, 4) r
    WHERE NOT EXISTS (SELECT 1 FROM shown WHERE {_IN_CELL} AND payer = r.partner_name)"""

MIXED_PAYER_GROUPS = f"""
    SELECT {_GROUP}, count(DISTINCT paying_entity) AS payers, max(payer) AS credited_payer,
           count(*) AS event_count, count(*) FILTER (WHERE paying_entity != payer) AS miscredited_events,
           {revenue_sql("cpm", "paying_entity != payer")} AS miscredited_revenue
    FROM ({_CREDITED}) GROUP BY {_GROUP} HAVING payers > 1"""

AD_FORMAT = "CASE media_type WHEN 'banner' THEN 'display' ELSE media_type END"
_SSP_EVENTS = "ad_events WHERE event = 'served' AND network = 'HouseSSP'"


def standard_country(text: str) -> str:
    return f"(SELECT s.country FROM country_spellings s WHERE spelling = lower(trim(nullif({text}, ''), ' ')))"


SSP_OWN_INVENTORY_CHECK = f"""
    WITH e AS (
        SELECT day, publisher, placement, code, count(*) AS n, {revenue_sql("cpm")} AS amount
        FROM (SELECT CAST(event_ts AS DATE) AS day, organization_id AS publisher, cpm,
                     nullif({AD_FORMAT}, '') AS placement, {standard_country("ad_events.country")} AS code
              FROM {_SSP_EVENTS}) GROUP BY ALL),
    r AS (
        SELECT day, publisher, placement, code, sum(impressions) AS n, sum(revenue_usd) AS amount
        FROM (SELECT *, report_date AS day, publisher_id AS publisher, placement_type AS placement,
                     {standard_country("country_code")} AS code
              FROM ssp_report WHERE site_type IN ('own_site', 'own_player')) GROUP BY ALL)
    SELECT coalesce(e.day, r.day) AS report_date, coalesce(e.publisher, r.publisher) AS publisher_id,
           coalesce(e.placement, r.placement) AS placement_type, coalesce(e.code, r.code) AS country,
           coalesce(e.n, 0) AS event_impressions, CAST(coalesce(r.n, 0) AS BIGINT) AS reported_impressions,
           {money("e.amount")} AS event_revenue, {money("r.amount")} AS reported_revenue,
           CASE WHEN r.n IS NULL THEN 'no_report' WHEN e.n IS NULL THEN 'no_events'
                WHEN e.n = r.n AND e.amount = r.amount THEN 'equal' ELSE 'different' END AS status
    FROM e FULL JOIN r ON e.day = r.day AND e.publisher = r.publisher
     AND e.placement IS NOT DISTINCT FROM r.placement AND e.code IS NOT DISTINCT FROM r.code"""

SSP_DOUBLE_COUNT_CHECK = f"""
    SELECT report_date, publisher_id, placement_type, reported_impressions, event_impressions, reported_revenue,
           event_revenue, {money("greatest(0, least(reported_revenue, event_revenue))")} AS revenue_at_risk
    FROM (SELECT report_date, publisher_id, placement_type, {money("sum(revenue_usd)")} AS reported_revenue,
                 CAST(sum(impressions) AS BIGINT) AS reported_impressions
          FROM ssp_report WHERE {EXTERNAL} GROUP BY 1, 2, 3)
    JOIN (SELECT CAST(event_ts AS DATE) AS report_date, organization_id AS publisher_id,
                 {AD_FORMAT} AS placement_type, count(*) AS event_impressions, {revenue_sql("cpm")} AS event_revenue
          FROM {_SSP_EVENTS} GROUP BY 1, 2, 3) USING (report_date, publisher_id, placement_type)"""

SYNDICATION_TOTAL_CHECK = f"""
    SELECT transaction_date, partner_name, content_property, flat_fee, revenue_share, total_revenue,
           {money("total_revenue - flat_fee - revenue_share")} AS difference
    FROM syndication_revenue WHERE total_revenue != flat_fee + revenue_share"""

# SQL expressions per feed: (business date, amount in USD, arrival deadline).
_FEEDS = {
    "ad_events": (
        "CAST(event_ts AS DATE)",
        "CAST(cpm AS DECIMAL(28, 6)) * 0.001",
        None,
    ),
    "gam_data_transfer": (
        "CAST(event_ts AS DATE)",
        "CAST(cpm_usd AS DECIMAL(28, 6)) * 0.001",
        "event_ts + INTERVAL 8 HOUR",
    ),
    "demand_partner_reports": (
        "report_date",
        "revenue_usd",
        "report_date + INTERVAL 33 HOUR",
    ),
    "ssp_report": ("report_date", "revenue_usd", "report_date + INTERVAL 32 HOUR"),
    "syndication_revenue": (
        "transaction_date",
        "total_revenue",
        "transaction_date + INTERVAL 32 HOUR",
    ),
}

REPEATED_FEED_ROWS = " UNION ALL ".join(f"""
    SELECT '{feed}' AS feed, {day} AS business_date, count(*) AS total_rows,
           count(*) FILTER (WHERE copy > 1) AS surplus_rows, {money(f"sum({amount})")} AS total_amount,
           {money(f"sum({amount}) FILTER (WHERE copy > 1)")} AS surplus_amount
    FROM (SELECT *, row_number() OVER (PARTITION BY {", ".join(c[0] for c in payload_columns(feed))}) AS copy
          FROM {feed})
    GROUP BY 2""" for feed, (day, amount, _) in _FEEDS.items())

FEED_ARRIVAL_DEADLINES = " UNION ALL ".join(
    f"""
    SELECT '{feed}' AS feed, {day} AS business_date, count(*) AS total_rows,
           count(*) FILTER (WHERE received_at > {deadline}) AS late_rows,
           count(*) FILTER (WHERE received_at >= {day} + 4) AS missed_rows, max(received_at) AS last_received,
           {money(f"sum({amount}) FILTER (WHERE received_at >= {day} + 4)")} AS missed_revenue
    FROM {feed} GROUP BY 2"""
    for feed, (day, amount, deadline) in _FEEDS.items()
    if deadline
)

MISSING_REPORT_DAYS = """
    WITH present(feed, sender, property, day) AS (
        SELECT 'demand_partner_reports', partner_name, property_code, report_date FROM demand_partner_reports
        UNION SELECT 'ssp_report', 'HouseSSP', publisher_id, report_date FROM ssp_report
        UNION SELECT 'syndication_revenue', partner_name, content_property, transaction_date
        FROM syndication_revenue),
    ends AS (SELECT feed, max(day) AS latest FROM present GROUP BY feed),
    absent AS (
        SELECT feed, sender, property, CAST(unnest(generate_series(since, latest, INTERVAL 1 DAY)) AS DATE) AS day
        FROM (SELECT feed, sender, property, min(day) AS since FROM present GROUP BY ALL) JOIN ends USING (feed)
        EXCEPT SELECT * FROM present)
    SELECT feed, sender, property, min(day) AS gap_start, max(day) AS gap_end,
           CAST(count(*) AS INTEGER) AS missing_days, max(day) = max(latest) AS still_open
    FROM (SELECT *, day - CAST(row_number() OVER (PARTITION BY feed, sender, property ORDER BY day) AS INTEGER)
                 AS island FROM absent) JOIN ends USING (feed)
    GROUP BY feed, sender, property, island"""

_DECLARED = ", ".join(
    f"('{feed}', '{column}')"
    for feed in PAYLOADS
    for column, _, _ in payload_columns(feed)
)
PAYLOAD_SCHEMA_DRIFT = f"""
    WITH docs AS MATERIALIZED (SELECT * FROM ({DOCUMENTS}) WHERE doc IS NOT NULL AND {KNOWN_FEED}),
    listed(feed, field_name) AS (VALUES {_DECLARED}),
    seen AS (
        SELECT feed, entry.key AS field_name, count(*) AS present,
               count(*) FILTER (WHERE entry.type = 'NULL') AS nulled
        FROM docs, json_each(doc) AS entry GROUP BY 1, 2)
    SELECT feed, field_name, coalesce(known, false) AS declared, coalesce(present, 0) AS present_records,
           coalesce(nulled, 0) AS null_records, records - coalesce(present, 0) AS absent_records
    FROM seen FULL JOIN (SELECT *, true AS known FROM listed) USING (feed, field_name)
    JOIN (SELECT feed, count(*) AS records FROM docs GROUP BY feed) USING (feed)"""

_RULES = {
    "unknown_event": "event NOT IN ('served', 'pageView', 'videoEmbed')",
    "negative_cpm": "cpm < 0",
    "priced_non_impression": "event != 'served' AND cpm != 0",
    "no_network": "event = 'served' AND (network IS NULL OR network = '')",
    "unmapped_line_item": "line_item != '' AND line_item NOT IN (SELECT line_item_id FROM line_items_mapping)",
    "url_with_scheme": "lower(url) LIKE 'http://%' OR lower(url) LIKE 'https://%'",
    "unknown_country": f"{standard_country('ad_events.country')} IS NULL",
}
EVENT_QUALITY_GATE = " UNION ALL ".join(
    f"""
    SELECT CAST(event_ts AS DATE) AS event_date, '{rule}' AS rule_name, count(*) AS checked_rows,
           count(*) FILTER (WHERE broken) AS failed_rows, {revenue_sql("cpm", "broken")} AS failed_revenue,
           100 * failed_rows <= checked_rows AS passed
    FROM (SELECT *, {condition} AS broken FROM ad_events) GROUP BY 1"""
    for rule, condition in _RULES.items()
)

EVENT_COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT event_date, '{column}' AS column_name, count(*) AS total_rows, count(*) - count({column}) AS null_rows,
           count({column}) - count(filled) AS blank_rows, count(DISTINCT filled) AS distinct_values,
           CAST(coalesce(max(length(filled)), 0) AS INTEGER) AS max_length,
           first(filled ORDER BY frequency DESC, filled) AS top_value, max(frequency) AS top_rows
    FROM (SELECT *, count(filled) OVER (PARTITION BY event_date, filled) AS frequency
          FROM (SELECT {column}, nullif({column}, '') AS filled, CAST(event_ts AS DATE) AS event_date
                FROM ad_events))
    GROUP BY 1"""
    for column, data_type, _ in payload_columns("ad_events")
    if data_type == "text"
)

LATE_EVENT_LOSS = f"""
    SELECT CAST(event_ts AS DATE) AS event_date, window_hours, count(*) AS total_events,
           count(*) FILTER (WHERE missed) AS missed_events, {revenue_sql("cpm", "missed")} AS missed_revenue,
           count(*) FILTER (WHERE NOT missed AND CAST(received_at AS DATE) > CAST(event_ts AS DATE))
           AS midnight_events
    FROM (SELECT *, received_at >= date_trunc('hour', event_ts) + to_hours(window_hours) AS missed
          FROM (SELECT *, unnest([1, 2, 4, 8, 24]) AS window_hours FROM ad_events))
    GROUP BY 1, 2"""

UNMAPPED_LINE_ITEMS = f"""
    SELECT *, row_number() OVER (ORDER BY revenue DESC, line_item) AS priority
    FROM (SELECT line_item, count(*) AS event_count, count(DISTINCT organization_id) AS organizations,
                 {revenue_sql("cpm")} AS revenue, min(event_ts) AS first_seen, max(event_ts) AS last_seen
          FROM ad_events WHERE {_RULES["unmapped_line_item"]} GROUP BY 1)"""

LEDGER_REPEATED_GRAIN = f"""
    SELECT {GRAIN}, count(*) AS ledger_rows, count(DISTINCT stored_form) AS spellings, {TOTALS}
    FROM (SELECT * REPLACE ({BLANKS_AS_NULL})
          FROM (SELECT *, row({GRAIN}) AS stored_form FROM ledger_history WHERE rounded_hour IS NOT NULL))
    GROUP BY {GRAIN} HAVING count(*) > 1"""

_IN_LAST_LOOKBACK = """
    CASE WHEN e.event_date < DATE '2024-01-12' THEN day BETWEEN e.event_date AND e.event_date + 3
         WHEN e.event_date > DATE '2024-01-15' THEN day BETWEEN e.event_date - 3 AND e.event_date
         ELSE day BETWEEN DATE '2024-01-12' AND DATE '2024-01-15' END"""
_REBUILT = ledger_after(
    rollup(OPEN_DATES.timed),
    OPEN_DATES.ssp,
    OPEN_DATES.syndication,
    lambda ledger: ALWAYS.gam(ledger, near=_IN_LAST_LOOKBACK),
    OPEN_DATES.partner,
)
LEDGER_SOURCE_TIE_OUT = f"""
    SELECT event_date,
           CASE WHEN event = 'ssp_external' THEN 'ssp' WHEN event = 'syndication' THEN event
                WHEN network = 'GAM' THEN 'gam' WHEN {PARTNER_IMPRESSION} THEN 'partner' ELSE 'events' END AS step,
           CAST(sum(if(kept, event_count, 0)) AS BIGINT) AS stored_count,
           CAST(sum(if(kept, 0, event_count)) AS BIGINT) AS rebuilt_count,
           {money("sum(if(kept, revenue, 0))")} AS stored_revenue,
           {money("sum(if(kept, 0, revenue))")} AS rebuilt_revenue,
           {money("rebuilt_revenue - stored_revenue")} AS missing_revenue,
           stored_count = rebuilt_count AND stored_revenue = rebuilt_revenue AS ties_out
    FROM (SELECT *, true AS kept FROM ledger_history WHERE event_date {OPEN_DATES.dates}
          UNION ALL SELECT *, false FROM ({_REBUILT}))
    GROUP BY 1, 2"""

CELL = "report_date, partner_name, property_code, geo"
PARTNER_ALLOCATION_AUDIT = f"""
    SELECT {CELL}, count(*) AS ledger_rows, CAST(sum(events) AS BIGINT) AS impressions,
           {money("sum(estimate)")} AS estimated_revenue, {money("sum(due)")} AS allocated_revenue,
           {money("max(amount)")} AS reported_revenue,
           {money("reported_revenue - allocated_revenue")} AS rounding_loss,
           1000 * CAST(reported_revenue AS DOUBLE) / impressions AS effective_cpm
    FROM (SELECT *, {share("amount", "events", f"sum(events) OVER (PARTITION BY {CELL})")} AS due
          FROM (SELECT event_date AS report_date, max(paying_entity) AS partner_name,
                       organization_id AS property_code, lower(country) AS geo, count(*) AS events,
                       {revenue_sql("cpm")} AS estimate
                FROM ({events_with_grain(PARTNER_IMPRESSION)}) GROUP BY {GRAIN})
          JOIN (SELECT report_date, partner_name, property_code, lower(geo) AS geo, sum(revenue_usd) AS amount
                FROM demand_partner_reports GROUP BY ALL) USING ({CELL}))
    GROUP BY {CELL}"""

FEED_LOOKBACK_LOSS = " UNION ALL ".join(f"""
    SELECT '{feed}' AS feed, lookback_days, count(*) AS total_rows, count(*) FILTER (WHERE missed) AS missed_rows,
           {money(f"sum({amount})")} AS total_revenue,
           {money(f"sum({amount}) FILTER (WHERE missed)")} AS missed_revenue
    FROM (SELECT *, received_at >= {day} + lookback_days + 1 AS missed
          FROM (SELECT *, unnest([1, 2, 3, 5, 7]) AS lookback_days FROM {feed}))
    GROUP BY 2""" for feed, (day, amount, deadline) in _FEEDS.items() if deadline)

_REQUIRED = [
    (feed, column)
    for feed in PAYLOADS
    for column, _, is_required in payload_columns(feed)
    if is_required
]
_REQUIRED += [(feed, "received_at") for feed in _FEEDS]
_REQUIRED += [
    ("ledger_history", name)
    for name in ("event_date", "event", "organization_id", "revenue", "event_count")
]
_REPEATED_ITEMS = "(SELECT count(*) FROM (SELECT 1 FROM line_items_mapping GROUP BY line_item_id HAVING count(*) > 1))"
_CONSTRAINTS = [
    (table, "not_null", column, f"count(*) - count({column})")
    for table, column in _REQUIRED
]
_CONSTRAINTS += [("line_items_mapping", "unique", "line_item_id", _REPEATED_ITEMS)]
SOURCE_CONSTRAINT_CHECK = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{rule}' AS rule_name, '{column}' AS column_name, count(*) AS checked_rows,
           {violations_sql} AS violations, {violations_sql} = 0 AS passed FROM {table}"""
    for table, rule, column, violations_sql in _CONSTRAINTS
)

_PLAIN = r"nullif(regexp_replace(lower({}), '[^\pL\pN]', '', 'g'), '')"
FEED_NAME_ALIASES = f"""
    WITH known(kind, name, events) AS (
        SELECT 'payer', paying_entity, count(*) FROM ad_events GROUP BY 2
        UNION ALL SELECT 'owner', organization_id, count(*) FROM ad_events GROUP BY 2),
    sent(feed, column_name, kind, name, amount) AS (
        SELECT 'demand_partner_reports', 'partner_name', 'payer', partner_name, revenue_usd
        FROM demand_partner_reports
        UNION ALL SELECT 'demand_partner_reports', 'property_code', 'owner', property_code, revenue_usd
        FROM demand_partner_reports
        UNION ALL SELECT 'syndication_revenue', 'content_property', 'owner', content_property, total_revenue
        FROM syndication_revenue)
    SELECT feed, column_name, name, count(*) AS feed_rows, {money("sum(amount)")} AS revenue, suggested_name
    FROM (SELECT *, (SELECT first(k.name ORDER BY events DESC, k.name) FROM known k
                     WHERE k.kind = sent.kind AND {_PLAIN.format("k.name")} = {_PLAIN.format("sent.name")})
                 AS suggested_name
          FROM sent ANTI JOIN known USING (kind, name))
    GROUP BY ALL"""
