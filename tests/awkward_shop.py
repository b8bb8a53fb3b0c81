"""Generate a small synthetic shop dataset with a high rate of edge cases.

It includes IDs at both ends of the 64-bit range, timestamps on report boundaries and in the daylight saving
time gap, nulls, orphaned foreign keys, duplicate rows, malformed JSON, and hot keys in every table.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from tillsight.definitions import FUNNEL_PAGES

_BOUNDARY_DATES = (
    "2012-03-19 2012-03-20 2012-03-25 2012-04-12 2012-06-19 2012-07-28 2012-09-10 2012-10-27 2012-11-10 2012-11-27 "
    "2013-06-01 2013-12-30 2014-06-01 2014-10-01 2014-12-05 2014-12-30 2013-03-10T02:30 2012-11-04T01:30"
).split()
_HIGH_TRAFFIC_DATES = (
    "2012-07-01",
    "2012-07-10",
    "2012-10-01",
    "2012-10-31T23:50",
    "2013-07-01",
    "2014-07-01",
    "2014-12-10",
)
_URLS = (
    *FUNNEL_PAGES * 3,
    None,
    "",
    "/Products",
    "/cart ",
    "/süß",
    "/\U0001f9f8",
    "/～",
    "bought",
    "/a > /b",
)
_PRODUCT_PAGES = (
    (1, "/süß"),
    (1, "/süß"),
    (1, ""),
    (2, "/süß"),
    (3, "/cart"),
    (4, None),
    (99, "/home"),
    (None, ""),
)
_PAGEVIEW_GAPS_SECONDS = (
    0,
    0.000001,
    0.9,
    3,
    59.999999,
    60,
    300,
    1800,
    1800.000001,
    3600,
    3600.000001,
    -120,
    90000,
)


class _RandomDataGenerator(random.Random):
    def ids(self, count: int) -> list[int]:
        return sorted(
            {-(2**63), 2**63 - 1, 0}
            | {self.randrange(-(2**63), 2**63) for _ in range(count - 3)}
        )

    def pause(self) -> timedelta:
        return timedelta(seconds=self.choice(_PAGEVIEW_GAPS_SECONDS))

    def time(self) -> datetime:
        if self.random() < 0.3:
            return datetime.fromisoformat(self.choice(_BOUNDARY_DATES)) + timedelta(
                microseconds=self.choice((-1, 0, 1))
            )
        return datetime.fromisoformat(
            self.choice(_HIGH_TRAFFIC_DATES)
        ) + self.pause() * self.randrange(5)

    def amount(self) -> Decimal | None:
        return self.choice(
            (
                None,
                Decimal("48.00"),
                *(Decimal(self.randrange(-500, 9000)) / 100 for _ in range(4)),
            )
        )

    def parent(self, parent_ids: list[int]) -> int:
        """Return a foreign key: the same hot key a third of the time, and occasionally an orphaned one."""
        return self.choices(
            (parent_ids[1], self.choice(parent_ids), self.randrange(1000, 1005)),
            (33, 60, 7),
        )[0]


def _generate_sessions(rng: _RandomDataGenerator) -> list[dict]:
    return [
        {
            "website_session_id": id_,
            "created_at": rng.time(),
            "utm_source": rng.choice(
                ("gsearch",) * 8 + ("bsearch", "GSearch", "", "NULL", None, None)
            ),
            "utm_campaign": rng.choice(
                ("nonbrand",) * 6 + ("brand", "fête", "fe\u0302te", None)
            ),
            "http_referer": rng.choice(
                ("https://a.example", "https://b.example", "", None)
            ),
            "device_type": rng.choice(
                ("desktop", "desktop", "mobile", "desktop ", None)
            ),
        }
        for id_ in rng.ids(400)
    ]


def _generate_pageviews(
    rng: _RandomDataGenerator, session_starts: dict[int, datetime]
) -> list[dict]:
    pageviews = []
    last_event_at = dict(session_starts)
    for id_ in rng.ids(3000):
        session_id = rng.parent(list(session_starts))
        last_event_at[session_id] = (
            last_event_at.get(session_id, rng.time()) + rng.pause()
        )
        pageview = {
            "website_session_id": session_id,
            "created_at": last_event_at[session_id],
            "pageview_url": rng.choice(_URLS),
        }
        pageviews.append({"website_pageview_id": id_} | pageview)
    return pageviews + rng.choices(pageviews, k=150) + [pageviews[1500]] * 300


def _generate_orders(
    rng: _RandomDataGenerator, session_starts: dict[int, datetime]
) -> list[dict]:
    def make_order(id_: int, session_id: int | None) -> dict:
        return {
            "order_id": id_,
            "created_at": session_starts.get(session_id, rng.time()) + rng.pause(),
            "website_session_id": session_id,
            "user_id": rng.choice((None, 7, 7, *rng.sample(range(-40, 40), 3))),
            "primary_product_id": rng.choice((1, 1, 1, 2, 3, 4, 5, 99, None)),
            "items_purchased": rng.choice((1, 1, 2, 0, None)),
            "price_usd": rng.amount(),
            "cogs_usd": rng.amount(),
        }

    return [
        make_order(
            id_, rng.parent(list(session_starts)) if rng.random() < 0.8 else None
        )
        for id_ in rng.ids(300)
    ]


def _generate_order_items(
    rng: _RandomDataGenerator, order_ids: list[int]
) -> list[dict]:
    return [
        {
            "order_item_id": id_,
            "order_id": rng.parent(order_ids),
            "product_id": rng.choice((1, 1, 1, 2, 3, 4, 5, 99, None)),
            "created_at": rng.time(),
            "is_primary_item": rng.choice((0, 0, 1, 1, 2, None)),
            "price_usd": rng.amount(),
            "cogs_usd": rng.amount(),
        }
        for id_ in rng.ids(800)
    ]


def _generate_refunds(
    rng: _RandomDataGenerator, order_id_by_item: dict[int, int]
) -> list[dict]:
    def make_refund(id_: int, item_id: int) -> dict:
        order_id = order_id_by_item.get(
            item_id if rng.random() < 0.8 else rng.choice(list(order_id_by_item)), 1000
        )
        keys = {
            "order_item_refund_id": id_,
            "order_item_id": item_id,
            "order_id": order_id,
        }
        return keys | {"refund_amount_usd": rng.amount()}

    return [
        make_refund(id_, rng.parent(list(order_id_by_item))) for id_ in rng.ids(250)
    ]


def _generate_json_document(rng: _RandomDataGenerator, row: dict) -> str | None:
    def to_noisy_json_value(value):
        if isinstance(value, datetime):
            return rng.choice(
                (f"{value:%Y-%m-%d %H:%M:%S}",) * 12
                + ("2013-02-30 10:00:00", value.isoformat(), None)
            )
        if isinstance(value, (int, Decimal)):
            number = float(value) if isinstance(value, Decimal) else value
            return rng.choice(
                (number,) * 20 + (str(value), str(value), 12345, "n/a", None, [1], True)
            )
        return value

    fields = [
        ("_id", f"{rng.getrandbits(32):x}"),
        *((name, to_noisy_json_value(value)) for name, value in row.items()),
    ]
    fields += rng.sample(
        [("note", 'a "b" \\ é\n'), ('odd " name', {"order_id": 1}), ("", [])],
        rng.randrange(2),
    )
    text = json.dumps(
        dict(rng.sample(fields, len(fields) - rng.randrange(2))),
        ensure_ascii=rng.random() < 0.5,
    )
    malformed_variants = (
        text[:-1],
        text[:20],
        text + "}",
        text + text,
        f"[{text}]",
        "",
        None,
    )
    return rng.choice((text,) * 40 + (f" {text}\n", *malformed_variants))


def _generate_export_lines(rng: _RandomDataGenerator, rows: list[dict]) -> list[dict]:
    export_dates = [datetime(2015, 1, day) for day in range(1, 10)]
    lines = [
        {
            "line_id": id_,
            "exported_at": rng.choice(export_dates),
            "doc": _generate_json_document(rng, rng.choice(rows)),
        }
        for id_ in rng.ids(600)
    ]
    return lines + rng.choices(lines, k=60)


def generate_edge_case_shop(seed: int = 1) -> dict[str, list[dict]]:
    """Return the rows of all nine tables in random order, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    sessions = _generate_sessions(rng)
    session_starts = {row["website_session_id"]: row["created_at"] for row in sessions}
    orders = _generate_orders(rng, session_starts)
    items = _generate_order_items(rng, [row["order_id"] for row in orders])
    product_names = ["Otter", "Otter", None, 'Lämmchen, "gift" ', "Owl", "Never sold"]
    tables = {
        "website_sessions": sessions,
        "website_pageviews": _generate_pageviews(rng, session_starts),
        "shop_orders": orders,
        "order_items": items,
        "order_item_refunds": _generate_refunds(
            rng, {row["order_item_id"]: row["order_id"] for row in items}
        ),
        "products": [
            {"product_id": id_, "product_name": name}
            for id_, name in enumerate(product_names, 1)
        ],
        "order_documents": _generate_export_lines(rng, orders),
        "session_documents": _generate_export_lines(rng, sessions),
        "product_pages": [
            {"product_id": product_id, "page_url": url}
            for product_id, url in _PRODUCT_PAGES
        ],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
