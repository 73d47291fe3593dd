"""Reference DuckDB SQL for each batch job over the source tables. Tests compare job output against it.

These queries favor readability over performance: they join row by row and apply one step at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timedelta

GRAIN = (
    "event_date, rounded_hour, event, organization_id, adunit, media_type, network, domain, line_item, "
    "advertiser, ad_deal_type, demand_owner, country"
)
GRAIN_NAMES = GRAIN.split(", ")
EVENT_GRAIN = GRAIN.replace(" advertiser,", "")
BLANKS_AS_NULL = ", ".join(f"nullif({name}, '') AS {name}" for name in GRAIN_NAMES[4:])
PARTNER_IMPRESSION = "event = 'served' AND network NOT IN ('', 'GAM', 'HouseSSP')"
EXTERNAL = "site_type IN ('external', 'ext_player')"
ON_TIME = "received_at < date_trunc('hour', event_ts) + INTERVAL 2 HOUR"

Step = Callable[[str], str]


def money(value: str) -> str:
    return f"CAST(coalesce({value}, 0) AS DECIMAL(28, 9))"


def revenue_sql(cpm: str, condition: str = "true") -> str:
    return money(f"sum({cpm}) FILTER (WHERE {condition}) * 0.001")


def nanos(amount: str) -> str:
    return f"CAST(replace(CAST(CAST({amount} AS DECIMAL(28, 9)) AS VARCHAR), '.', '') AS HUGEINT)"


def nanos_to_dollars(amount_nanos: str) -> str:
    return (
        f"CAST(CAST({amount_nanos} AS DECIMAL(28, 0)) * 0.000000001 AS DECIMAL(28, 9))"
    )


def share(amount: str, weight: str, total: str) -> str:
    return nanos_to_dollars(f"{nanos(amount)} * {weight} // nullif({total}, 0)")


def events_with_grain(condition: str = "true") -> str:
    """Return SQL for individual events with the ledger's grain columns; `item` is the raw line item."""
    return f"""
        SELECT * REPLACE ({BLANKS_AS_NULL}) FROM (
            SELECT e.*, e.line_item AS item, m.advertiser, split_part(url, '/', 1) AS domain,
                   CAST(event_ts AS DATE) AS event_date, CAST(hour(event_ts) AS INTEGER) AS rounded_hour
            FROM (SELECT * FROM ad_events WHERE {condition}) e
            LEFT JOIN line_items_mapping m ON m.line_item_id = e.line_item)"""


def rollup(condition: str = "true") -> str:
    return f"""
        SELECT {GRAIN}, {revenue_sql("cpm")} AS revenue, count(*) AS event_count
        FROM ({events_with_grain(condition)}) GROUP BY {GRAIN}"""


def _grain_join_condition(
    ledger_alias: str, group_alias: str, grain: str = GRAIN
) -> str:
    columns = grain.split(", ")
    equality_conditions = [
        f"{ledger_alias}.{name} = {group_alias}.{name}" for name in columns[:4]
    ]
    null_safe_conditions = [
        f"nullif({ledger_alias}.{name}, '') IS NOT DISTINCT FROM {group_alias}.{name}"
        for name in columns[4:]
    ]
    return " AND ".join(equality_conditions + null_safe_conditions)


def refresh(first_hour: datetime, last_hour: datetime) -> Step:
    hour_range = f"BETWEEN TIMESTAMP '{first_hour}' AND TIMESTAMP '{last_hour}'"
    rollup_sql = rollup(f"date_trunc('hour', event_ts) {hour_range}")
    return lambda ledger: f"""
        SELECT * FROM {ledger} WHERE (event_date + to_hours(rounded_hour) {hour_range}) IS NOT TRUE
        UNION ALL BY NAME {rollup_sql}"""


class Period:
    """SQL builders for the ledger steps over a date range, using source rows received before a deadline."""

    def __init__(self, first: date | str, last: date | str, deadline: str = "infinity"):
        self.dates = f"BETWEEN DATE '{first}' AND DATE '{last}'"
        self.known = f"received_at < TIMESTAMP '{deadline}'"
        self.timed = f"CAST(event_ts AS DATE) {self.dates} AND {self.known}"

    def ssp(self, ledger: str, stale: str | None = None) -> str:
        return f"""
            SELECT * FROM {ledger} WHERE NOT (event = 'ssp_external' AND event_date {stale or self.dates})
            UNION ALL BY NAME
            SELECT report_date AS event_date, 'ssp_external' AS event, publisher_id AS organization_id,
                   placement_type AS media_type, 'HouseSSP' AS network, country_code AS country,
                   revenue_usd AS revenue, impressions AS event_count
            FROM ssp_report WHERE {EXTERNAL} AND report_date {self.dates} AND {self.known}"""

    def syndication(self, ledger: str, stale: str | None = None) -> str:
        return f"""
            SELECT * FROM {ledger} WHERE NOT (event = 'syndication' AND event_date {stale or self.dates})
            UNION ALL BY NAME
            SELECT transaction_date AS event_date, 'syndication' AS event, content_property AS organization_id,
                   partner_name AS advertiser, total_revenue AS revenue, article_count AS event_count
            FROM syndication_revenue WHERE transaction_date {self.dates} AND {self.known}"""

    def gam(self, ledger: str, near: str = "true") -> str:
        """Return GAM reconciliation SQL. `near` is an extra predicate on the transfer row's `day` and event `e`."""
        return f"""
            SELECT l.* REPLACE (coalesce(g.revenue, l.revenue) AS revenue, coalesce(g.note, l.note) AS note)
            FROM {ledger} l LEFT JOIN (
                SELECT {GRAIN}, {revenue_sql("coalesce(paid, cpm)")} AS revenue,
                       CASE count(paid) WHEN count(*) THEN 'gam_all' WHEN 0 THEN 'gam_none'
                            ELSE 'gam_some' END AS note
                FROM (
                    SELECT *, (SELECT sum(cpm_usd)
                               FROM (SELECT *, CAST(event_ts AS DATE) AS day FROM gam_data_transfer WHERE {self.timed})
                               WHERE lower(session_id) = lower(e.sessionid) AND line_item_id = e.item
                                 AND {near}) AS paid
                    FROM ({events_with_grain(f"network = 'GAM' AND {self.timed}")}) e)
                GROUP BY {GRAIN}) g ON {_grain_join_condition("l", "g")}"""

    def partner(
        self, ledger: str, grain: str = GRAIN, reports: str = "demand_partner_reports"
    ) -> str:
        total_events = "sum(l.event_count) OVER (PARTITION BY report_date, partner_name, property_code, geo)"
        return f"""
            SELECT * EXCLUDE (due)
                     REPLACE (coalesce(due, revenue) AS revenue, if(due IS NULL, note, 'shared') AS note)
            FROM (
                SELECT l.*, {share("r.amount", "l.event_count", total_events)} AS due
                FROM {ledger} l
                LEFT JOIN (SELECT {grain}, max(paying_entity) AS payer
                           FROM ({events_with_grain(f"{PARTNER_IMPRESSION} AND {self.timed}")})
                           GROUP BY {grain}) p ON {_grain_join_condition("l", "p", grain)}
                LEFT JOIN (SELECT report_date, partner_name, property_code, lower(geo) AS geo,
                                  sum(revenue_usd) AS amount
                           FROM {reports} WHERE geo != '' AND {self.known} GROUP BY ALL) r
                  ON report_date = l.event_date AND partner_name = payer
                 AND property_code = l.organization_id AND geo = lower(l.country))"""

    def stored_partner(
        self, ledger: str, reports: str = "demand_partner_reports"
    ) -> str:
        """Return `partner` SQL without advertiser in the join key, since stored advertisers may be stale."""
        return self.partner(ledger, EVENT_GRAIN, reports)

    @property
    def steps(self) -> list[Step]:
        return [self.ssp, self.syndication, self.gam, self.partner]

    @property
    def run_steps(self) -> list[Step]:
        return [self.ssp, self.syndication, self.gam, self.stored_partner]


def stages(start: str, *steps: Step) -> str:
    """Chain the steps into CTEs named `stage0`, `stage1`, ... and finally `result`. `note` marks repriced rows."""
    ctes = [
        f"stage0 AS MATERIALIZED (SELECT *, CAST(NULL AS VARCHAR) AS note FROM ({start}))"
    ]
    ctes += [
        f"stage{n + 1} AS MATERIALIZED ({step(f'stage{n}')})"
        for n, step in enumerate(steps)
    ]
    return f"WITH {', '.join(ctes)}, result AS (SELECT * FROM stage{len(steps)})"


def ledger_after(start: str, *steps: Step) -> str:
    return f"{stages(start, *steps)} SELECT {GRAIN}, revenue, event_count FROM result"


def _scheduled_steps(first_run: datetime, num_runs: int) -> list[Step]:
    steps = []
    for run_time in (first_run + timedelta(hours=n) for n in range(num_runs)):
        period = Period(run_time.date() - timedelta(days=3), run_time.date())
        steps.append(
            refresh(run_time - timedelta(hours=min(run_time.hour, 1)), run_time)
        )
        steps += [period.ssp, period.syndication] if run_time.hour in (8, 9) else []
        steps += [period.gam] if run_time.hour in (16, 17) else []
        steps += [period.stored_partner] if run_time.hour in (9, 10) else []
    return steps


HISTORY = "SELECT * FROM ledger_history"
LOOKBACK = Period("2024-01-12", "2024-01-15")
OPEN_DATES = Period("2024-01-07", "2024-01-16")
ALWAYS = Period("-infinity", "infinity")
_REFRESH = refresh(datetime(2024, 1, 15, 7), datetime(2024, 1, 15, 8))
_BY_MIDNIGHT = rollup("received_at < TIMESTAMP '2024-01-16'")
_AT_EIGHT = (
    HISTORY + " UNION ALL " + rollup("received_at < TIMESTAMP '2024-01-15 08:00:00'")
)

EVENTS_HOURLY_ROLLUP = rollup()
EVENTS_WINDOW_REFRESH = ledger_after(HISTORY, _REFRESH)
EVENTS_MIDNIGHT_REFRESH = ledger_after(
    HISTORY, refresh(datetime(2024, 1, 14, 23), datetime(2024, 1, 15))
)
SSP_EXTERNAL_LOAD = ledger_after(HISTORY, LOOKBACK.ssp)
SYNDICATION_LOAD = ledger_after(HISTORY, LOOKBACK.syndication)
GAM_RECONCILIATION = ledger_after(_BY_MIDNIGHT, LOOKBACK.gam)
PARTNER_RECONCILIATION = ledger_after(_BY_MIDNIGHT, LOOKBACK.stored_partner)
LEDGER_BUILD = ledger_after(rollup(LOOKBACK.timed), *LOOKBACK.steps)
LEDGER_HOURLY_RUN = ledger_after(_AT_EIGHT, _REFRESH, *LOOKBACK.run_steps)
LEDGER_CATCH_UP = ledger_after(
    rollup("received_at < TIMESTAMP '2024-01-14 16:00:00'"),
    *_scheduled_steps(datetime(2024, 1, 14, 16), 19),
)
LEDGER_BACKFILL = f"""
    {HISTORY} WHERE event_date NOT {OPEN_DATES.dates}
    UNION ALL ({ledger_after(rollup(OPEN_DATES.timed), *OPEN_DATES.steps)})"""

_AT_DEADLINE = Period("2024-01-13", "2024-01-16", "2024-01-16 10:00:00")
LEDGER_MORNING_CLOSE = f"""
    {stages(rollup(_AT_DEADLINE.timed), *_AT_DEADLINE.steps)}
    SELECT {GRAIN}, revenue, event_count,
           CASE WHEN rounded_hour IS NULL OR network = 'HouseSSP' OR note IN ('gam_all', 'shared') THEN 'actual'
                WHEN note = 'gam_some' THEN 'partial' ELSE 'estimate' END AS revenue_status
    FROM result WHERE event_date = DATE '2024-01-15'"""

_AUDITED = [
    ("start", "false", "false"),
    ("events", "event_date = DATE '2024-01-15' AND rounded_hour IN (7, 8)", "false"),
    ("ssp", f"event = 'ssp_external' AND event_date {LOOKBACK.dates}", "false"),
    ("syndication", f"event = 'syndication' AND event_date {LOOKBACK.dates}", "false"),
    ("gam", "false", "note LIKE 'gam%'"),
    ("partner", "false", "note = 'shared'"),
]
LEDGER_RUN_AUDIT = stages(
    _AT_EIGHT, _REFRESH, *LOOKBACK.run_steps
) + " UNION ALL ".join(
    f"""
    SELECT {step_no} AS step_no, '{step}' AS step,
           (SELECT count(*) FROM stage{max(step_no - 1, 0)} WHERE {replace_condition}) AS rows_deleted,
           count(*) FILTER (WHERE {replace_condition}) AS rows_inserted,
           count(*) FILTER (WHERE {update_condition}) AS rows_updated,
           count(*) AS ledger_rows, {money("sum(revenue)")} AS ledger_revenue
    FROM stage{step_no}"""
    for step_no, (step, replace_condition, update_condition) in enumerate(_AUDITED)
)

# Payload schema per feed: column name and type, with a '!' suffix on required fields.
PAYLOADS = {
    "ad_events": "event_ts time!, event text!, organization_id text!, adunit text, media_type text, "
    "network text, cpm price!, sessionid text, url text, line_item text, ad_deal_type text, "
    "demand_owner text, paying_entity text, country text",
    "gam_data_transfer": "event_ts time!, session_id text!, ad_unit_id text, line_item_id text, "
    "country_name text, impressions count!, cpm_usd price!",
    "demand_partner_reports": "report_date date!, partner_name text!, property_code text!, ad_unit text, "
    "geo text, impressions count!, revenue_usd money!",
    "ssp_report": "report_date date!, publisher_id text!, placement_type text!, site_type text, "
    "country_code text, impressions count!, revenue_usd money!",
    "syndication_revenue": "transaction_date date!, partner_name text!, content_property text!, "
    "article_count count!, flat_fee money!, revenue_share money!, total_revenue money!",
    "line_items_mapping": "line_item_id text!, advertiser text!",
}
_NUMBERS = {"count": "BIGINT", "price": "DECIMAL(18, 6)", "money": "DECIMAL(28, 9)"}
_TIMES = {"date": ("%Y-%m-%d", "DATE"), "time": ("%Y-%m-%d %H:%M:%S", "TIMESTAMP")}


def payload_columns(feed: str) -> list[tuple[str, str, bool]]:
    column_specs = [column.split() for column in PAYLOADS[feed].split(", ")]
    return [(name, kind.rstrip("!"), kind.endswith("!")) for name, kind in column_specs]


def _parse_field_sql(name: str, kind: str) -> str:
    raw_value = f"(doc ->> '{name}')"
    if kind in _NUMBERS:
        return f"if(json_exists(doc, '{name}'), TRY_CAST({raw_value} AS {_NUMBERS[kind]}), 0)"
    if kind in _TIMES:
        time_format, sql_type = _TIMES[kind]
        parsed = f"try_strptime({raw_value}, '{time_format}')"
        return f"CAST(if(strftime({parsed}, '{time_format}') = {raw_value}, {parsed}, NULL) AS {sql_type})"
    return raw_value


def _rejection_cases_sql(feed: str) -> str:
    columns = payload_columns(feed)
    required_checks = [
        (
            f"json_type(doc, '{name}') = 'NULL'"
            if kind in _NUMBERS
            else f"(doc ->> '{name}') IS NULL"
        )
        for name, kind, is_required in columns
        if is_required
    ]
    time_checks = [
        f"{_parse_field_sql(name, kind)} IS NULL"
        for name, kind, _ in columns
        if kind in _TIMES
    ]
    number_checks = [
        f"{_parse_field_sql(name, kind)} IS NULL"
        for name, kind, _ in columns
        if kind in _NUMBERS
    ]
    checks_by_reason = {
        "missing_required": required_checks,
        "bad_time": time_checks,
        "bad_number": number_checks,
    }
    return " ".join(
        f"WHEN feed = '{feed}' AND ({' OR '.join(checks)}) THEN '{reason}'"
        for reason, checks in checks_by_reason.items()
        if checks
    )


KNOWN_FEED = f"feed IN {tuple(PAYLOADS)}"
DOCUMENTS = """
    SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END
           AS doc
    FROM landing_records"""
JUDGED_RECORDS = f"""
    judged AS MATERIALIZED (
        SELECT * EXCLUDE (fault),
               if(feed = 'line_items_mapping' AND fault IS NULL
                  AND record_id > min(record_id) OVER (PARTITION BY feed, fault, doc ->> 'line_item_id'),
                  'duplicate_key', fault) AS reason
        FROM (
            SELECT *, CASE WHEN ({KNOWN_FEED}) IS NOT TRUE THEN 'unknown_feed' WHEN doc IS NULL THEN 'malformed'
                           {" ".join(map(_rejection_cases_sql, PAYLOADS))} END AS fault
            FROM ({DOCUMENTS})))"""
_AMOUNT = f"""
    CASE feed WHEN 'ad_events' THEN {_parse_field_sql("cpm", "price")}
              WHEN 'gam_data_transfer' THEN {_parse_field_sql("cpm_usd", "price")}
              WHEN 'syndication_revenue' THEN {_parse_field_sql("total_revenue", "money")}
              WHEN 'line_items_mapping' THEN 0 ELSE {_parse_field_sql("revenue_usd", "money")} END"""
LOAD_FIGURES = f"""
    count(*) - count(reason) AS loaded_rows, count(reason) AS rejected_rows,
    {money(f"sum({_AMOUNT}) FILTER (WHERE reason IS NULL)")} AS amount"""


def _accepted_rows_sql(feed: str) -> str:
    columns = ", ".join(
        f"{_parse_field_sql(name, kind)} AS {name}"
        for name, kind, _ in payload_columns(feed)
    )
    return f"SELECT record_id, {columns}, received_at FROM judged WHERE feed = '{feed}' AND reason IS NULL"


SOURCE_TABLES_LOAD = (
    f"WITH {JUDGED_RECORDS} SELECT feed, {LOAD_FIGURES} FROM judged GROUP BY feed"
)
EVENT_INGEST = f"WITH {JUDGED_RECORDS} {_accepted_rows_sql('ad_events')}"
INGEST_QUARANTINE = f"""
    WITH {JUDGED_RECORDS} SELECT record_id, feed, payload, reason FROM judged WHERE reason IS NOT NULL"""
LEDGER_FIRST_BUILD = f"""
    WITH {JUDGED_RECORDS}, {", ".join(f"{feed} AS MATERIALIZED ({_accepted_rows_sql(feed)})" for feed in PAYLOADS)}
    SELECT * FROM ({ledger_after(rollup("false"), _REFRESH, *LOOKBACK.run_steps)})"""

TOTALS = f"{money('sum(revenue)')} AS revenue, CAST(sum(event_count) AS BIGINT) AS event_count"

LEDGER_ROW_CORRECTIONS = """
    SELECT * REPLACE (nullif(domain, 'https:') AS domain) FROM ledger_history
    WHERE (strftime(event_date, '%Y-%m') = '2023-11' AND network = 'ServerBid') IS NOT TRUE"""

LATE_EVENT_MERGE = f"""
    SELECT {GRAIN}, {revenue_sql("cpm")} AS revenue, count(*) AS event_count,
           count(*) FILTER (WHERE NOT {ON_TIME}) AS late_events,
           CASE WHEN bool_and({ON_TIME}) THEN 'unchanged' WHEN bool_or({ON_TIME}) THEN 'updated'
                ELSE 'inserted' END AS merge_action
    FROM ({events_with_grain()}) GROUP BY {GRAIN}"""

_DECIDING_EDITS = """
    SELECT line_item_id, advertiser FROM line_item_updates
    QUALIFY row_number() OVER (PARTITION BY line_item_id ORDER BY changed_at DESC, update_id DESC) = 1"""

LEDGER_ADVERTISER_RESTATEMENT = f"""
    WITH edits AS ({_DECIDING_EDITS})
    SELECT * FROM ledger_history ANTI JOIN edits ON line_item = line_item_id
    UNION ALL
    SELECT {GRAIN}, {TOTALS}
    FROM (SELECT l.* REPLACE (edits.advertiser AS advertiser)
          FROM ledger_history l JOIN edits ON line_item = line_item_id)
    GROUP BY {GRAIN}"""

_FOLDED = "event_date < DATE '2023-11-17' AND rounded_hour IS NOT NULL"
LEDGER_DAILY_COMPACTION = f"""
    {HISTORY} WHERE NOT ({_FOLDED})
    UNION ALL
    SELECT {GRAIN}, {TOTALS}
    FROM (SELECT * REPLACE (CAST(NULL AS INTEGER) AS rounded_hour, {BLANKS_AS_NULL})
          FROM ({HISTORY} WHERE {_FOLDED}))
    GROUP BY {GRAIN}"""

_KEPT = "event_ts >= TIMESTAMP '2023-11-17'"
EVENT_RETENTION_PURGE = f"""
    SELECT CAST(event_ts AS DATE) AS event_date, count(*) FILTER (WHERE NOT {_KEPT}) AS rows_removed,
           count(*) FILTER (WHERE {_KEPT}) AS rows_kept, {revenue_sql("cpm", _KEPT)} AS revenue_kept
    FROM ad_events GROUP BY 1"""

EVENT_DEDUPLICATION = """
    SELECT * EXCLUDE (received_at), min(received_at) AS received_at, count(*) AS copies
    FROM ad_events GROUP BY ALL"""

MAPPING_UPSERT = f"""
    WITH edits AS ({_DECIDING_EDITS})
    SELECT *, 'unchanged' AS merge_action FROM line_items_mapping ANTI JOIN edits USING (line_item_id)
    UNION ALL
    SELECT line_item_id, e.advertiser,
           CASE WHEN m.advertiser = e.advertiser THEN 'unchanged'
                WHEN m.advertiser IS NULL THEN 'inserted' ELSE 'updated' END
    FROM edits e LEFT JOIN line_items_mapping m USING (line_item_id) WHERE e.advertiser IS NOT NULL"""

MAPPING_APPEND = f"""
    WITH {JUDGED_RECORDS}, live AS ({MAPPING_UPSERT}),
    outcomes AS (
        SELECT record_id, doc ->> 'line_item_id' AS line_item_id, doc ->> 'advertiser' AS advertiser,
               coalesce(reason, if(live.advertiser IS NULL, 'loaded', 'duplicate_key')) AS outcome
        FROM judged LEFT JOIN live ON live.line_item_id = (doc ->> 'line_item_id')
        WHERE feed = 'line_items_mapping')
    SELECT record_id, line_item_id, outcome, stored_advertiser
    FROM outcomes LEFT JOIN (
        SELECT line_item_id, advertiser AS stored_advertiser FROM live
        UNION ALL SELECT line_item_id, advertiser FROM outcomes WHERE outcome = 'loaded') USING (line_item_id)"""


def _resolved(name: str, event_col: str) -> str:
    normalize = r"regexp_replace(lower({}), '[^\p{{L}}\p{{Nd}}]', '', 'g')".format
    return f"""coalesce((
        SELECT {event_col} FROM (SELECT {event_col}, count(*) AS events FROM ad_events GROUP BY 1)
        WHERE {normalize(event_col)} = {normalize(name)} AND {normalize(name)} != ''
        ORDER BY {event_col} = {name} DESC, events DESC, {event_col} LIMIT 1), {name})"""


PARTNER_ALIAS_RECONCILIATION = f"""
    {stages(rollup())},
    named AS MATERIALIZED (
        SELECT *, {_resolved("partner_name", "paying_entity")} AS partner,
               {_resolved("property_code", "organization_id")} AS property
        FROM demand_partner_reports),
    resolved AS (
        SELECT * REPLACE (partner AS partner_name, property AS property_code),
               partner != named.partner_name OR property != named.property_code AS changed
        FROM named),
    renamed AS (SELECT * FROM resolved WHERE changed)
    SELECT a.* EXCLUDE (note), b.revenue AS revenue_without_aliases,
           {money("if(c.note = 'shared', c.revenue, 0)")} AS recovered_revenue
    FROM ({ALWAYS.stored_partner("result", "resolved")}) a
    JOIN ({ALWAYS.stored_partner("result")}) b ON {_grain_join_condition("a", "b")}
    JOIN ({ALWAYS.stored_partner("result", "renamed")}) c ON {_grain_join_condition("a", "c")}"""

_NEW_NAME = """'Lumbrix''s; --:portal "2"'"""
LEDGER_BOUND_WRITES = f"""
    SELECT * FROM (
        SELECT * REPLACE (
            if(event = 'syndication' AND advertiser = 'Lumbrix, Daily', {_NEW_NAME}, advertiser) AS advertiser)
        FROM ledger_history)
    WHERE (event = 'syndication' AND advertiser = {_NEW_NAME} AND event_date {OPEN_DATES.dates}) IS NOT TRUE
    UNION ALL BY NAME
    SELECT transaction_date AS event_date, 'syndication' AS event, content_property AS organization_id,
           {_NEW_NAME} AS advertiser, total_revenue AS revenue, article_count AS event_count
    FROM syndication_revenue WHERE partner_name = 'Lumbrix, Daily' AND transaction_date {OPEN_DATES.dates}"""

MAPPING_HISTORY = """
    WITH states AS (
        SELECT line_item_id, advertiser, CAST(NULL AS TIMESTAMP) AS valid_from FROM line_items_mapping
        UNION ALL
        SELECT line_item_id, advertiser, changed_at FROM line_item_updates
        QUALIFY update_id = max(update_id) OVER (PARTITION BY line_item_id, changed_at)),
    changes AS (
        SELECT * FROM states WINDOW item AS (PARTITION BY line_item_id ORDER BY valid_from NULLS FIRST)
        QUALIFY advertiser IS DISTINCT FROM lag(advertiser) OVER item)
    SELECT line_item_id, CAST(count(advertiser) OVER item AS INTEGER) AS version_no, advertiser, valid_from,
           lead(valid_from) OVER item AS valid_to
    FROM changes WINDOW item AS (PARTITION BY line_item_id ORDER BY valid_from NULLS FIRST)
    QUALIFY advertiser IS NOT NULL"""

PUBLISHER_STATEMENT_EXPORT = f"""
    SELECT strftime(event_date, '%Y-%m') AS statement_month, organization_id, event,
           nullif(advertiser, '') AS advertiser, {TOTALS}
    FROM ledger_history GROUP BY 1, 2, 3, 4"""

LEDGER_BOUND_QUERY = f"""
    SELECT advertiser, ad_deal_type, count(*) AS ledger_rows, {TOTALS} FROM ledger_history
    WHERE event_date BETWEEN DATE '2023-10-01' AND DATE '2023-12-31' AND advertiser != 'The "Ombrel" Feed'
    GROUP BY 1, 2"""

LEDGER_BOUND_STATEMENTS = f"""
    SELECT if(event_date < DATE '2024-01-07', 'closed', 'open') AS batch_label,
           CAST(date_trunc('month', event_date) AS DATE) AS month_start, organization_id, event, {TOTALS}
    FROM ledger_history WHERE event_date BETWEEN DATE '2023-09-01' AND DATE '2024-01-16' GROUP BY 1, 2, 3, 4"""

_WRITES = [
    ("fail", "report_date < DATE '2024-01-12'", 1),
    ("append", "true", 1),
    ("fail", "true", 1),
    ("replace", EXTERNAL, 1),
    ("append", EXTERNAL, 2),
]
TABLE_WRITE_MODES = " UNION ALL ".join(
    f"""
    SELECT {write_no} AS write_no, '{mode}' AS write_mode, {write_no} = 3 AS refused,
           {num_copies} * count(*) AS table_rows, {money(f"{num_copies} * sum(revenue_usd)")} AS table_revenue
    FROM ssp_report WHERE {row_filter}"""
    for write_no, (mode, row_filter, num_copies) in enumerate(_WRITES, start=1)
)
