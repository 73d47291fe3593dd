"""Generate small edge-case tables with frequent key and timestamp collisions.

Values are sampled from small pools of blanks, nulls, case variants and window-boundary timestamps. This produces
duplicate keys, timestamp ties and stored ledger rows that share a grain key with events. All data is synthetic,
including the corrupted payloads.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from random import Random

from tests import rows

ADVERTISERS = [
    "Acme",
    "acme ",
    "",
    'Say "hi", Ltd.',
    "Line\nbreak",
    "Ünï",
    "\U0001f600",
    "Ａ",
]
ORGANIZATIONS = ["org", "org", "org", "Org", "pub", ""]
ITEMS = ["L1", "L1", "L2", "L3", "l1", "", None]
PAYERS = ["buyer", "buyer", "Buyer", "édge", "", None]
SESSIONS = ["Abc", "abc", "ABC", "undefined", "Éa", "s2", "", None]
COUNTRIES = ["XA", "XA", "xa", " xa", "XB", "ZZ", "", None]
URLS = [
    "a.example/x",
    "a.example",
    "https://WWW.a.example:1/x?y",
    "b.example#z",
    "/x",
    "www.",
    "",
    None,
]
PRICES = ["0", "1", "1", "2.5", "0.000001", "0.000002", "-3.333333", "999999999.999999"]
AMOUNTS = [
    "0",
    "100",
    "0.000000007",
    "-1.000000001",
    "33.333333333",
    "12345678901234.123456789",
]
DATES = [date(2024, 1, day) for day in (7, 11, 12, 14, 15, 15, 15, 16, 17)]
BASE_TIMESTAMPS = [
    datetime(2023, 11, 17),
    datetime(2024, 1, 12),
    datetime(2024, 1, 14, 16),
    datetime(2024, 1, 14, 18),
    datetime(2024, 1, 15),
    *[datetime(2024, 1, 15, hour) for hour in (7, 8, 8, 8, 9)],
    datetime(2024, 1, 16),
    datetime(2024, 3, 10, 2, 30),
]
OFFSET_SECONDS = [
    0,
    0,
    0,
    -1,
    1,
    300,
    600,
    601,
    -600,
    1800,
    1801,
    3600,
    -3600,
    0.000001,
    600.000001,
]
DELAY_SECONDS = [
    0,
    0,
    0,
    -5,
    3600,
    7199,
    7200,
    8 * 3600,
    26 * 3600,
    34 * 3600,
    4 * 86400,
]


class _RowGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice
        self.placements = [self._placement() for _ in range(40)]

    def _placement(self) -> dict:
        pick = self.pick
        return {
            "event": pick(
                ["served"] * 7 + ["pageView", "pageView", "videoEmbed", "Served"]
            ),
            "organization_id": pick(ORGANIZATIONS),
            "media_type": pick(["banner", "video", "video", "display", "", None]),
            "network": pick(
                ["GAM"] * 4
                + ["HeaderBid"] * 4
                + ["HouseSSP", "HouseSSP", "gam", "", None]
            ),
            "url": pick(URLS),
            "line_item": pick(ITEMS),
            "ad_deal_type": pick(["rtb", "direct", "", None]),
            "demand_owner": pick(["house", None]),
            "country": pick(COUNTRIES),
        }

    def timed(self) -> dict:
        event_ts = self.pick(BASE_TIMESTAMPS) + timedelta(
            seconds=self.pick(OFFSET_SECONDS)
        )
        return {
            "event_ts": event_ts,
            "received_at": event_ts + timedelta(seconds=self.pick(DELAY_SECONDS)),
        }

    def dated(self, date_column: str) -> dict:
        day = self.pick(DATES)
        delay = timedelta(hours=self.pick([32, 33, 34, 40, 58, 96]))
        return {
            date_column: day,
            "received_at": datetime(day.year, day.month, day.day) + delay,
        }

    def event(self) -> dict:
        pick = self.pick
        event_fields = {
            "adunit": pick(["top", "", None]),
            "sessionid": pick(SESSIONS),
            "paying_entity": pick(PAYERS),
        }
        return {
            **pick(self.placements),
            **self.timed(),
            **event_fields,
            "cpm": pick(PRICES),
        }

    def actual(self) -> dict:
        match_key = {
            "session_id": self.pick([*SESSIONS[:-1], "stray"]),
            "line_item_id": self.pick([*ITEMS, "L9"]),
        }
        return rows.actual(**match_key, **self.timed(), cpm_usd=self.pick(PRICES))

    def partner_report(self) -> dict:
        pick = self.pick
        return rows.partner_report(
            **self.dated("report_date"),
            partner_name=pick(PAYERS[:-1]),
            property_code=pick(ORGANIZATIONS[:-1]),
            ad_unit=pick(["top", "side", "", None]),
            geo=pick(COUNTRIES),
            impressions=pick([0, 1, 2, 10, 11]),
            revenue_usd=pick(AMOUNTS),
        )

    def ssp_row(self) -> dict:
        pick = self.pick
        return rows.ssp_row(
            **self.dated("report_date"),
            publisher_id=pick(ORGANIZATIONS),
            placement_type=pick(["display", "video", ""]),
            site_type=pick(
                ["external", "ext_player", "own_site", "own_player", "External", None]
            ),
            country_code=pick(["XAA", "xaa", "", None]),
            revenue_usd=pick(AMOUNTS),
        )

    def payment(self) -> dict:
        name_fields = {
            "partner_name": self.pick(ADVERTISERS),
            "content_property": self.pick(ORGANIZATIONS),
        }
        return rows.payment(
            **self.dated("transaction_date"),
            **name_fields,
            total_revenue=self.pick(["3", *AMOUNTS]),
        )

    def ledger_row(self, mapping: dict) -> dict:
        pick = self.pick
        event = self.event()
        historical_dates = [
            date(2023, 11, 4) + timedelta(weeks=week) for week in range(10)
        ]
        return {
            **event,
            "event_date": pick([event["event_ts"].date(), pick(historical_dates)]),
            "rounded_hour": pick([event["event_ts"].hour] * 5 + [None]),
            "event": pick([event["event"]] * 6 + ["ssp_external", "syndication"]),
            "network": pick([event["network"]] * 6 + ["ServerBid"]),
            "domain": event["url"] and event["url"].split("/")[0],
            "advertiser": pick(
                [mapping.get(event["line_item"])] * 3 + [pick(ADVERTISERS)]
            ),
            "revenue": pick(AMOUNTS),
            "event_count": pick([0, 1, 1, 7]),
        }

    def record(self, record_id: int) -> dict:
        pick = self.pick
        row_factories = {
            "ad_events": self.event,
            "gam_data_transfer": self.actual,
            "demand_partner_reports": self.partner_report,
            "ssp_report": self.ssp_row,
            "syndication_revenue": self.payment,
            "line_items_mapping": lambda: rows.mapping_row(
                pick(ITEMS), pick(ADVERTISERS)
            ),
        }
        feed = pick(["ad_events"] * 3 + list(row_factories))
        fields = {
            name: value
            for name, value in row_factories[feed]().items()
            if name != "received_at"
        }
        fault_type = self.random.randrange(12)
        if fault_type == 0:
            del fields[pick(list(fields))]
        elif fault_type == 1:
            fields[pick(list(fields))] = pick(
                [None, "", "n/a", "2024-02-30", "2024-1-5", "9" * 25]
            )
        elif fault_type == 2:
            fields[pick(["debug", "Event"])] = pick([{"cpm": None}, [1], None])
        payload = json.dumps(fields, default=str)
        if fault_type == 3:
            payload = pick(
                [None, "", "null", "[]", payload[:-1], payload + "x", f"[{payload}]"]
            )
        elif fault_type == 4:
            feed = pick([feed, feed, None, "AD_EVENTS"])
        return rows.record(record_id, feed, payload, pick(BASE_TIMESTAMPS))

    def several(self, row_factory, count: int) -> list[dict]:
        """Generate `count` rows and append duplicates of a random 10% sample."""
        generated_rows = [row_factory() for _ in range(count)]
        return generated_rows + self.random.sample(generated_rows, count // 10)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    generator = _RowGenerator(seed)
    mapping = {"L1": "Acme", "L2": "", "": "Blank Item Inc.", "L4": "Ünï"}
    record_ids = iter(range(1000))
    return {
        "ad_events": generator.several(generator.event, 1500),
        "gam_data_transfer": generator.several(generator.actual, 150),
        "demand_partner_reports": generator.several(generator.partner_report, 400),
        "ssp_report": generator.several(generator.ssp_row, 120),
        "syndication_revenue": generator.several(generator.payment, 40),
        "ledger_history": generator.several(lambda: generator.ledger_row(mapping), 600),
        "landing_records": generator.several(
            lambda: generator.record(next(record_ids)), 700
        ),
        "line_items_mapping": [rows.mapping_row(*pair) for pair in mapping.items()],
        "line_item_updates": [
            rows.mapping_update(
                i,
                generator.pick(ITEMS[:-1]),
                generator.pick([*ADVERTISERS[:3], None]),
                generator.pick(BASE_TIMESTAMPS),
            )
            for i in range(40)
        ],
        "country_spellings": [
            {"spelling": text, "country": text[:2].upper()}
            for text in ("xa", "xaa", "xb")
        ],
    }
