"""DuckDB reference queries over the source tables. Tests compare each exact report against its query."""

from __future__ import annotations

from adledger.plans.duckdb_sql import (
    ALWAYS,
    EVENT_GRAIN,
    EXTERNAL,
    GRAIN,
    GRAIN_NAMES,
    OPEN_DATES,
    PARTNER_IMPRESSION,
    TOTALS,
    Period,
    nanos_to_dollars,
    revenue_sql,
    events_with_grain,
    ledger_after,
    money,
    nanos,
    rollup,
    share,
    stages,
)
from adledger.quality.duckdb_sql import AD_FORMAT, CELL, PRICED_EVENTS, standard_country

MONTH = "CAST(date_trunc('month', event_date) AS DATE)"
HOST = r"""nullif(regexp_replace(regexp_split_to_array(regexp_replace(lower(url), '^https?://', ''),
                                                       '[/?#:]')[1], '^www\.', ''), '')"""


def revenue_where(condition: str) -> str:
    return money(f"sum(revenue) FILTER (WHERE {condition})")


def _stage_revenue_delta(stage: int) -> str:
    return money(
        f"{revenue_where(f'stage = {stage}')} - {revenue_where(f'stage = {stage - 1}')}"
    )


REVENUE_BRIDGE = f"""
    {stages(rollup(OPEN_DATES.timed), *OPEN_DATES.steps)}
    SELECT event_date, organization_id, {_stage_revenue_delta(0)} AS estimated_revenue, {_stage_revenue_delta(3)} AS gam_adjustment,
           {_stage_revenue_delta(4)} AS partner_adjustment, {_stage_revenue_delta(1)} AS ssp_revenue, {_stage_revenue_delta(2)} AS syndication_revenue,
           {revenue_where("stage = 4")} AS final_revenue
    FROM ({" UNION ALL ".join(f"SELECT *, {n} AS stage FROM stage{n}" for n in range(5))}) GROUP BY 1, 2"""


def _ledger_as_of(deadline: str) -> str:
    period = Period("2024-01-07", "2024-01-14", deadline)
    return f"SELECT {GRAIN}, {TOTALS} FROM ({ledger_after(rollup(period.timed), *period.steps)}) GROUP BY {GRAIN}"


LEDGER_RESTATEMENT_DIFF = f"""
    SELECT n.* EXCLUDE (revenue, event_count), if(o.revenue IS NULL, 'added', 'changed') AS change_kind,
           o.revenue AS old_revenue, n.revenue AS new_revenue,
           o.event_count AS old_count, n.event_count AS new_count
    FROM ({_ledger_as_of("2024-01-16 10:00:00")}) n LEFT JOIN ({_ledger_as_of("2024-01-15 10:00:00")}) o
      ON {" AND ".join(f"n.{name} IS NOT DISTINCT FROM o.{name}" for name in GRAIN_NAMES)}
    WHERE n.revenue IS DISTINCT FROM o.revenue OR n.event_count != o.event_count"""

GAM_MEAN_PRICE_RECONCILIATION = f"""
    SELECT CAST(event_ts AS DATE) AS event_date, CAST(hour(event_ts) AS INTEGER) AS rounded_hour,
           organization_id, nullif(line_item, '') AS line_item, count(*) AS event_count,
           count(actual_cpm) AS matched_events, {revenue_sql("cpm")} AS estimated_revenue,
           {revenue_sql("coalesce(actual_cpm, cpm)")} AS revenue
    FROM ({PRICED_EVENTS}) WHERE network = 'GAM' GROUP BY 1, 2, 3, 4"""

_APART = "abs(epoch_us(t.event_ts) - epoch_us(e.event_ts))"
GAM_NEAREST_ACTUAL = f"""
    SELECT e.event_ts, organization_id, sessionid, line_item, cpm, t.event_ts AS actual_ts, cpm_usd AS actual_cpm
    FROM (SELECT *, row_number() OVER () AS id FROM ad_events WHERE network = 'GAM') e
    LEFT JOIN gam_data_transfer t
      ON lower(session_id) = lower(sessionid) AND line_item_id = line_item AND {_APART} <= 3600000000
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_APART}, t.event_ts, t.received_at DESC, cpm_usd) = 1"""

GAM_ONE_TO_ONE_MATCHING = f"""
    SELECT CAST(e.event_ts AS DATE) AS event_date, organization_id, count(cpm_usd) AS paired_events,
           count(*) - count(cpm_usd) AS unpaired_events, {revenue_sql("cpm_usd")} AS actual_revenue,
           {revenue_sql("cpm", "cpm_usd IS NULL")} AS fallback_revenue
    FROM (SELECT *, row_number() OVER (PARTITION BY lower(sessionid), line_item
                                       ORDER BY event_ts, cpm, organization_id) AS place
          FROM ad_events WHERE network = 'GAM') e
    LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY lower(session_id), line_item_id
                                            ORDER BY event_ts, received_at, cpm_usd) AS place
               FROM gam_data_transfer) t
      ON lower(session_id) = lower(sessionid) AND line_item_id = line_item AND t.place = e.place
    GROUP BY 1, 2"""

CELL_EVENTS = f"""
    SELECT *, CAST(event_ts AS DATE) AS report_date, paying_entity AS partner_name,
           organization_id AS property_code, lower(country) AS geo
    FROM ad_events WHERE {PARTNER_IMPRESSION} AND paying_entity != '' AND country != ''"""
CELL_REPORTS = "SELECT * REPLACE (lower(geo) AS geo) FROM demand_partner_reports"

PARTNER_ADUNIT_ALLOCATION = f"""
    SELECT {CELL}, adunit, event_count, direct_revenue,
           {share("amount - sum(direct_revenue) OVER cell", "event_count", "sum(event_count) OVER cell")}
           AS pooled_revenue
    FROM (SELECT {CELL}, adunit, event_count, sum(revenue_usd) AS amount,
                 {money("sum(revenue_usd) FILTER (WHERE ad_unit = adunit)")} AS direct_revenue
          FROM (SELECT {CELL}, nullif(adunit, '') AS adunit, count(*) AS event_count
                FROM ({CELL_EVENTS}) GROUP BY 1, 2, 3, 4, 5)
          JOIN ({CELL_REPORTS}) USING ({CELL}) GROUP BY {CELL}, adunit, event_count)
    WINDOW cell AS (PARTITION BY {CELL})"""

PARTNER_ALLOCATION_NO_REMAINDER = f"""
    WITH parts AS (
        SELECT *, abs(amount) * event_count // sum(event_count) OVER cell AS whole,
               abs(amount) * event_count % sum(event_count) OVER cell AS fraction
        FROM (SELECT {CELL}, CAST(hour(event_ts) AS INTEGER) AS rounded_hour, count(*) AS event_count
              FROM ({CELL_EVENTS}) GROUP BY ALL)
        JOIN (SELECT {CELL}, {nanos("sum(revenue_usd)")} AS amount FROM ({CELL_REPORTS}) GROUP BY ALL)
        USING ({CELL}) WINDOW cell AS (PARTITION BY {CELL}))
    SELECT {CELL}, rounded_hour, event_count, {nanos_to_dollars("sign(amount) * (whole + if(lucky, 1, 0))")} AS revenue
    FROM (SELECT *, row_number() OVER (cell ORDER BY fraction DESC, rounded_hour)
                    <= abs(amount) - sum(whole) OVER cell AS lucky
          FROM parts WINDOW cell AS (PARTITION BY {CELL}))"""

SSP_HOURLY_SPREAD = f"""
    SELECT report_date, publisher_id, rounded_hour,
           if(weight IS NULL, amount,
              {share("amount", "weight", "sum(weight) OVER (PARTITION BY report_date, publisher_id)")}) AS revenue
    FROM (SELECT report_date, publisher_id, {money("sum(revenue_usd)")} AS amount
          FROM ssp_report WHERE {EXTERNAL} GROUP BY 1, 2)
    LEFT JOIN (SELECT CAST(event_ts AS DATE) AS report_date, CAST(hour(event_ts) AS INTEGER) AS rounded_hour,
                      count(*) AS weight
               FROM ad_events WHERE event = 'served' AND network = 'HouseSSP' GROUP BY 1, 2) USING (report_date)"""

ADVERTISER_AT_EVENT_TIME = f"""
    SELECT CAST(event_ts AS DATE) AS event_date, advertiser, count(*) AS impressions, {revenue_sql("cpm")} AS revenue,
           {revenue_sql("cpm", "advertiser IS DISTINCT FROM mapped")} AS moved_revenue
    FROM (
        SELECT event_ts, cpm, m.advertiser AS mapped, if(update_id IS NULL, m.advertiser, u.advertiser) AS advertiser
        FROM (SELECT *, row_number() OVER () AS id FROM ad_events WHERE event = 'served')
        LEFT JOIN line_items_mapping m ON m.line_item_id = line_item
        LEFT JOIN line_item_updates u ON u.line_item_id = line_item AND changed_at <= event_ts
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, update_id DESC) = 1)
    GROUP BY 1, 2"""

_LINES = ", ".join(
    revenue_where(f"line = '{business_line}'") + f" AS {business_line}_revenue"
    for business_line in ("display", "video", "ssp", "syndication", "other")
)
REVENUE_BY_BUSINESS_LINE = f"""
    SELECT *, CAST(total_revenue AS DOUBLE) / nullif(sum(total_revenue) OVER (PARTITION BY month_start), 0)
           AS month_share
    FROM (SELECT {MONTH} AS month_start, organization_id, {_LINES}, {money("sum(revenue)")} AS total_revenue
          FROM (SELECT *, CASE WHEN event = 'ssp_external' THEN 'ssp' WHEN event = 'syndication' THEN event
                               WHEN media_type = 'video' THEN 'video'
                               WHEN media_type IN ('banner', 'display') THEN 'display' ELSE 'other' END AS line
                FROM ledger_history)
          GROUP BY 1, 2)"""

REVENUE_BY_COUNTRY = f"""
    SELECT {MONTH} AS month_start, code AS country, nullif({AD_FORMAT}, '') AS ad_format,
           {revenue_where("event = 'served'")} AS tracked_revenue,
           {revenue_where("event = 'ssp_external'")} AS external_revenue,
           CAST(sum(event_count) AS BIGINT) AS impressions
    FROM (SELECT *, {standard_country("ledger_history.country")} AS code FROM ledger_history)
    WHERE event IN ('served', 'ssp_external') GROUP BY 1, 2, 3"""

_CUBED = "month_start, network, media_type, ad_deal_type"
REVENUE_CUBE = f"""
    SELECT CAST(grouping({_CUBED}) AS INTEGER) AS rolled_up, {_CUBED}, {money("sum(amount)")} AS revenue,
           CAST(sum(event_count) AS BIGINT) AS impressions, count(DISTINCT organization_id) AS organizations,
           1000 * CAST(sum(amount) AS DOUBLE) / nullif(sum(event_count), 0) AS ecpm
    FROM (SELECT {MONTH} AS month_start, nullif(network, '') AS network, nullif(media_type, '') AS media_type,
                 nullif(ad_deal_type, '') AS ad_deal_type, organization_id, revenue AS amount, event_count
          FROM ledger_history WHERE event = 'served')
    GROUP BY CUBE ({_CUBED}) HAVING count(*) > 0"""


def _daily_series(condition: str) -> str:
    return f"""
        WITH chosen AS (SELECT * FROM ledger_history WHERE {condition}),
        series AS (
            SELECT organization_id, event_date, {money("sum(revenue)")} AS revenue
            FROM (SELECT organization_id,
                         CAST(unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY)) AS DATE)
                         AS event_date
                  FROM chosen GROUP BY 1)
            LEFT JOIN chosen USING (organization_id, event_date) GROUP BY 1, 2)"""


def _trailing_aggregate_sql(aggregate: str, condition: str) -> str:
    return f"""(SELECT {aggregate} FROM series p
                WHERE p.organization_id = s.organization_id AND p.event_date <= s.event_date AND {condition})"""


REVENUE_TREND = f"""
    {_daily_series("true")}
    SELECT *, CAST(revenue AS DOUBLE) / nullif(week_ago_revenue, 0) AS week_ratio
    FROM (SELECT *, {money(_trailing_aggregate_sql("sum(revenue)", "p.event_date > s.event_date - 7"))} AS trailing_7_days,
                 {money(_trailing_aggregate_sql("sum(revenue)", "p.event_date >= date_trunc('month', s.event_date)"))}
                 AS month_to_date,
                 {_trailing_aggregate_sql("max(revenue)", "p.event_date = s.event_date - 7")} AS week_ago_revenue
          FROM series s)"""

REVENUE_ANOMALIES = f"""
    {_daily_series("rounded_hour IS NOT NULL AND event_date <= DATE '2024-01-06'")}
    SELECT organization_id, event_date, revenue, CAST(past[2] + past[3] AS DOUBLE) / 2 AS baseline,
           if(revenue > past[2] + past[3], 'spike', 'drop') AS direction
    FROM (SELECT *, {_trailing_aggregate_sql("list_sort(list(revenue))", "s.event_date - p.event_date IN (7, 14, 21, 28)")}
                 AS past FROM series s)
    WHERE len(past) = 4 AND past[2] + past[3] > 0
      AND (revenue > past[2] + past[3] OR 4 * revenue < past[2] + past[3])"""

_ADVERTISED = "ledger_history WHERE event = 'served' AND advertiser != ''"

TOP_ADVERTISERS_PER_ORGANIZATION = f"""
    SELECT month_start, organization_id,
           CAST(row_number() OVER (own ORDER BY revenue DESC, advertiser) AS INTEGER) AS revenue_rank, advertiser,
           revenue, impressions, CAST(revenue AS DOUBLE) / nullif(sum(revenue) OVER own, 0) AS revenue_share
    FROM (SELECT {MONTH} AS month_start, organization_id, advertiser, {money("sum(revenue)")} AS revenue,
                 CAST(sum(event_count) AS BIGINT) AS impressions FROM {_ADVERTISED} GROUP BY 1, 2, 3)
    WINDOW own AS (PARTITION BY month_start, organization_id) QUALIFY revenue_rank <= 5"""

ADVERTISER_CONCENTRATION = f"""
    SELECT advertiser, revenue, row_number() OVER ranked AS revenue_rank,
           CAST(sum(revenue) OVER ranked AS DOUBLE) / sum(revenue) OVER () AS cumulative_share,
           CASE WHEN sum(revenue) OVER ranked - revenue < 0.80 * sum(revenue) OVER () THEN 'A'
                WHEN sum(revenue) OVER ranked - revenue < 0.95 * sum(revenue) OVER () THEN 'B'
                ELSE 'C' END AS tier
    FROM (SELECT advertiser, {money("sum(revenue)")} AS revenue FROM {_ADVERTISED} GROUP BY 1)
    WHERE revenue > 0 WINDOW ranked AS (ORDER BY revenue DESC, advertiser)"""

ADVERTISER_RETENTION = f"""
    WITH accounts AS (
        SELECT row(organization_id, advertiser) AS account, event_date, revenue,
               min({MONTH}) OVER (PARTITION BY organization_id, advertiser) AS cohort_month
        FROM {_ADVERTISED})
    SELECT cohort_month, CAST(date_diff('month', cohort_month, event_date) AS INTEGER) AS months_since,
           count(DISTINCT account) AS active_accounts, max(size) AS cohort_accounts,
           active_accounts / cohort_accounts AS retention, {money("sum(revenue)")} AS revenue
    FROM accounts JOIN (SELECT cohort_month, count(DISTINCT account) AS size FROM accounts GROUP BY 1)
    USING (cohort_month) GROUP BY 1, 2"""

_VIEWS_AND_ADS = """count(*) FILTER (WHERE event = 'pageView') AS page_views,
                    count(*) FILTER (WHERE event = 'served') AS impressions"""

SITE_PAGE_RPM = f"""
    SELECT CAST(event_ts AS DATE) AS event_date, organization_id, {HOST} AS host, {_VIEWS_AND_ADS},
           {revenue_sql("cpm", "event = 'served'")} AS revenue, impressions / nullif(page_views, 0) AS ads_per_page,
           1000 * CAST(revenue AS DOUBLE) / nullif(page_views, 0) AS page_rpm
    FROM ad_events GROUP BY 1, 2, 3"""

SESSION_REVENUE = f"""
    SELECT organization_id, lower(sessionid) AS session_key, min(event_ts) AS first_ts,
           max(event_ts) AS last_ts, {_VIEWS_AND_ADS},
           first(url ORDER BY event_ts, url) FILTER (WHERE event = 'pageView' AND url != '') AS entry_url,
           {revenue_sql("cpm", "event = 'served'")} AS estimated_revenue,
           {revenue_sql("coalesce(actual_cpm, cpm)", "event = 'served'")} AS revenue
    FROM ({PRICED_EVENTS}) WHERE sessionid != '' GROUP BY 1, 2"""

VIDEO_FUNNEL = """
    WITH viewed AS (
        SELECT *, lower(sessionid) AS session_key, min(event_ts) FILTER (WHERE event = 'pageView')
               OVER (PARTITION BY organization_id, lower(sessionid)) AS first_view
        FROM ad_events WHERE sessionid != ''),
    embedded AS (
        SELECT *, min(event_ts) FILTER (WHERE event = 'videoEmbed' AND event_ts >= first_view)
               OVER (PARTITION BY organization_id, session_key) AS first_embed
        FROM viewed WHERE first_view IS NOT NULL)
    SELECT organization_id, count(DISTINCT session_key) AS viewed_sessions,
           count(DISTINCT session_key) FILTER (WHERE first_embed IS NOT NULL) AS embedded_sessions,
           count(DISTINCT session_key) FILTER (
               WHERE event = 'served' AND media_type = 'video' AND event_ts >= first_embed) AS monetized_sessions,
           monetized_sessions / nullif(embedded_sessions, 0) AS fill_rate
    FROM embedded GROUP BY 1"""

PROPERTY_CONSOLIDATION = f"""
    WITH RECURSIVE hosted AS (SELECT organization_id, {HOST} AS host, cpm FROM ad_events),
    sites AS (SELECT DISTINCT organization_id, host FROM hosted),
    links AS (SELECT DISTINCT a.organization_id AS one, b.organization_id AS other
              FROM sites a JOIN sites b USING (host)),
    reached(organization_id, relative) AS (
        SELECT organization_id, organization_id FROM sites
        UNION SELECT organization_id, other FROM reached JOIN links ON one = relative),
    members AS (SELECT organization_id, min(relative) AS family_id FROM reached GROUP BY 1)
    SELECT * FROM members JOIN (
        SELECT family_id, count(DISTINCT organization_id) AS family_size, count(DISTINCT host) AS family_hosts,
               {revenue_sql("cpm")} AS family_revenue
        FROM hosted JOIN members USING (organization_id) GROUP BY 1) USING (family_id)"""

CPM_PERCENTILES = f"""
    SELECT organization_id, nullif(network, '') AS network, nullif(media_type, '') AS media_type,
           count(*) AS impressions,
           {", ".join(f"list(cpm ORDER BY cpm)[(count(*) * {p} + 99) // 100] AS p{p}" for p in (10, 50, 90, 99))}
    FROM ad_events WHERE event = 'served' GROUP BY 1, 2, 3"""

_UNMATCHED = """NOT EXISTS (
    SELECT 1 FROM gam_data_transfer WHERE lower(session_id) = lower(e.sessionid) AND line_item_id = e.item)"""
PAYER_RECEIVABLES = f"""
    {stages(rollup(), *ALWAYS.steps)},
    debts AS (
        SELECT l.event_date, revenue,
               CASE WHEN l.rounded_hour IS NOT NULL THEN payer
                    WHEN l.event = 'syndication' THEN l.advertiser ELSE 'HouseSSP' END AS debtor,
               CASE WHEN l.rounded_hour IS NULL OR l.network = 'HouseSSP' OR note = 'shared' THEN 0
                    WHEN l.network = 'GAM' THEN unmatched ELSE revenue END AS estimated
        FROM result l LEFT JOIN (
            SELECT {GRAIN}, max(paying_entity) AS payer, {revenue_sql("cpm", "lacks_actual")} AS unmatched
            FROM (SELECT *, {_UNMATCHED} AS lacks_actual FROM ({events_with_grain()}) e) GROUP BY {GRAIN}) g
        ON {" AND ".join(f"l.{name} IS NOT DISTINCT FROM g.{name}" for name in GRAIN_NAMES)})
    SELECT {MONTH} AS month_start, nullif(debtor, '') AS payer, {money("sum(revenue)")} AS amount_due,
           {money("sum(revenue - estimated)")} AS confirmed_amount, {money("sum(estimated)")} AS estimated_amount
    FROM debts GROUP BY 1, 2"""

EVENT_REVENUE_ATTRIBUTION = f"""
    WITH sent AS (SELECT * FROM ad_events),
    credited AS (
        WITH ad_events AS (SELECT *, sent AS as_sent FROM sent)
        SELECT *, if({PARTNER_IMPRESSION}, max(paying_entity) OVER (PARTITION BY {EVENT_GRAIN}), NULL) AS payer
        FROM ({events_with_grain()})),
    priced AS (
        SELECT as_sent, count(*) OVER (PARTITION BY event_date, payer, organization_id, lower(country)) AS sharing,
               (SELECT sum(revenue_usd) FROM demand_partner_reports
                WHERE report_date = event_date AND partner_name = payer AND property_code = organization_id
                  AND lower(geo) = lower(country)) AS reported,
               (SELECT sum(cpm_usd) FROM gam_data_transfer t
                WHERE network = 'GAM' AND lower(session_id) = lower(sessionid) AND line_item_id = item
                  AND CAST(t.event_ts AS DATE) BETWEEN event_date AND event_date + 3) AS paid
        FROM credited)
    SELECT * EXCLUDE (received_at, sharing, reported, paid),
           coalesce({share("reported", "1", "sharing")}, {money("coalesce(paid, cpm) * 0.001")}) AS revenue,
           CASE WHEN paid IS NOT NULL THEN 'gam_actual' WHEN reported IS NOT NULL THEN 'partner_report'
                WHEN network = 'HouseSSP' THEN 'ssp_actual' ELSE 'estimate' END AS revenue_source
    FROM (SELECT unnest(as_sent), sharing, reported, paid FROM priced)"""
