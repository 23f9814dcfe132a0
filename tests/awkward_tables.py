"""Small raw tables covering the edge cases that the source feeds allow.

All data is synthetic, including the malformed values. Values are sampled from small pools,
so ties, nulls, duplicates and boundary values occur frequently.
"""

from __future__ import annotations

from datetime import timedelta
from random import Random

from tests.support import day, index, parse_utc_timestamp, make_quote

INVALID_NUMBERS = [
    None,
    "",
    "-",
    "NaN",
    "Infinity",
    "1e999",
    "1,204.55",
    "0x1p3",
    "7d",
    "\t5",
    "5\n",
]
EDGE_CASE_NUMBERS = [" 101.5  ", "+1.02e2", "99.", ".5E2", "0", "-3"]
TIE_BREAKER_COLUMNS = ["volume", "turnover", "pe", "pb"]
INVALID_DATES = [
    None,
    "",
    " ",
    "-",
    "Date",
    "2023-02-30",
    "2023-1-5",
    " 2023-03-01",
    "01/03/2023",
]
TEXTS = [
    None,
    "",
    "  ",
    'say "hi", twice',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "é😀",
    "#1",
]
STATES = ["AA", "AA", "AA", " aa  ", "BB", "bb", "C", "DDD", "", None]
CITIES = ["Örby", " örby  ", "ORBY", "Ash", "", None]
AMOUNTS = [0.0, 0.1, 0.2, 0.95, 1.0, 9.5, 10.0, 10.0, 19.0, 20.0, 20.0, -5.0, None]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all twelve raw tables, keyed by table name."""
    return generate_market_tables(Random(seed)) | generate_retail_tables(Random(seed))


def generate_market_tables(rng: Random) -> dict[str, list[dict]]:
    choice = rng.choice
    registry = [
        index("CORE 50", "broad", has_volume=False),
        index("WIDE", "broad"),
        index("SMALL", "size"),
        index("ODD KIND", "Sector"),
        index("A+B 100% & C, LTD"),
        index("twin one"),
        index("Twin two", has_volume=False),
        index("FLAT"),
        index("SPARSE"),
        index("ENDED"),
        index("STUBS"),
        index("ONE DAY"),
        index("SILENT"),
    ]
    trade_dates = [
        day("2022-11-25") + timedelta(offset) for offset in range(470) if offset % 7 < 5
    ]

    def generate_random_walk() -> list[float]:
        levels = [100.0]
        for _ in trade_dates[1:]:
            levels.append(max(levels[-1] + choice([-3.1, -1.3, 0, 0, 1.7, 2.9]), 5.0))
        return [round(level, 2) for level in levels]

    shared_closes = generate_random_walk()
    series = {
        name: generate_random_walk()
        for name in ("CORE 50", "WIDE", "SMALL", "ODD KIND", "SPARSE", "ENDED")
    }
    series |= {
        "A+B 100% & C, LTD": generate_random_walk(),
        "twin one": shared_closes,
        "Twin two": shared_closes,
    }
    series |= {"STRANGER": generate_random_walk(), "FLAT": [50.0] * len(trade_dates)}

    quotes = []
    for name, closes in series.items():
        for trade_date, close in zip(trade_dates, closes, strict=True):
            skip_by_index = {
                "CORE 50": (trade_date.year, trade_date.month) == (2023, 6),
                "SPARSE": rng.random() < 0.93,
                "ENDED": trade_date.year == 2024,
                "STRANGER": rng.random() < 0.97,
            }
            if skip_by_index.get(name):
                continue
            is_clean_series = name in ("twin one", "Twin two", "FLAT")
            for _ in range(choice([1, 1, 2, 4])):
                fields = {
                    column: choice([None, "-", 1, 2]) for column in TIE_BREAKER_COLUMNS
                }
                if not is_clean_series:
                    fields |= {
                        "high": close + choice([-1, 0, 2]),
                        "low": close - choice([0, 0, 1]),
                    }
                    if rng.random() < 0.12:
                        column = choice(["open", "high", "low", "div_yield"])
                        fields[column] = choice(INVALID_NUMBERS + EDGE_CASE_NUMBERS)
                quote = make_quote(
                    name,
                    trade_date,
                    close,
                    choice([str(trade_date)] * 9 + ["2024-03-20"]),
                    **fields,
                )
                if not is_clean_series and rng.random() < 0.06:
                    quote["close_text"] = choice(INVALID_NUMBERS + EDGE_CASE_NUMBERS)
                if not is_clean_series and rng.random() < 0.04:
                    quote["date_text"] = choice(INVALID_DATES + TEXTS)
                quotes.append(quote)
    quotes += [
        make_quote("WIDE", "2023-09-05", 1234.5),
        make_quote("ONE DAY", "2024-02-29", 10),
        make_quote("STUBS", "2023-05-02", 10),
        make_quote("STUBS", "2023-05-02", 11, "2024-03-01", open="-"),
    ]
    rng.shuffle(quotes)

    vix_levels = [
        "7.9",
        "8",
        "14.9",
        "15",
        "24.9",
        "25",
        "40",
        "100",
        "100.1",
        "0",
        "-",
        None,
    ]
    vix_quotes = [
        {
            "date_text": choice([str(trade_date)] * 30 + INVALID_DATES),
            "close_text": level,
        }
        | {"change_pct_text": choice(INVALID_NUMBERS + EDGE_CASE_NUMBERS)}
        for trade_date in trade_dates[40:]
        for level in rng.choices(vix_levels, k=choice([0, 1, 1, 2]))
    ]
    return {
        "index_registry": registry,
        "index_quotes": quotes,
        "vix_quotes": vix_quotes,
    }


def generate_retail_tables(rng: Random) -> dict[str, list[dict]]:
    choice = rng.choice

    def make_ids(prefix: str, count: int) -> list[str | None]:
        return [*(f"{prefix}{i}" for i in range(count)), f"{prefix.upper()}1", "", None]

    order_ids = make_ids("o", 260)
    customer_ids = make_ids("c", 150)
    seller_ids = make_ids("s", 14)
    product_ids = make_ids("p", 30)
    customer_unique_ids = [*make_ids("u", 70), *["reseller"] * 14]
    categories = [*(f"kind{i}" for i in range(14)), " kind1 ", "KIND1", "unknown", None]
    zip_codes = [100, 100, 100, 200, 200, 300, 999, 0, -1, None]
    zip_texts = ["100", "00100", " 100  ", "+200", "300"]
    zip_texts += ["1.0", "n/a", "4471-200", "3000000000", None]
    purchase_timestamps = [
        parse_utc_timestamp(text)
        for text in (
            "2022-02-28 12:00:00",
            "2022-03-01 00:00:00",
            "2022-03-02 00:00:00",
            "2023-02-27 23:59:59",
            "2023-02-28 00:00:00",
            "2023-03-01 00:00:00",
            "2023-03-02 07:00:00",
            "2023-11-05 08:30:00",
            "2023-12-31 23:59:59",
            "2024-01-01 00:00:00",
            "2024-02-29 03:00:00",
        )
    ]

    def add_random_offset(timestamp, *day_offsets):
        offset = choice([*day_offsets, *day_offsets, None])
        return (
            None
            if offset is None
            else timestamp + timedelta(offset, hours=choice([0, 0, 23]))
        )

    statuses = ["delivered"] * 12
    statuses += ["DELIVERED", " delivered ", " Canceled", "unavailable", "x", None]
    orders = []
    for order_id in order_ids:
        purchased_at = choice(purchase_timestamps)
        orders.append(
            {
                "order_id": order_id,
                "customer_id": choice([*customer_ids, "nobody", *["c1"] * 10]),
                "order_status": choice(statuses),
                "order_purchase_timestamp": choice([purchased_at] * 15 + [None]),
                "order_approved_at": add_random_offset(purchased_at, 0, 1),
                "order_delivered_carrier_date": add_random_offset(
                    purchased_at, 1, 2, 3
                ),
                "order_delivered_customer_date": add_random_offset(
                    purchased_at, -1, 9, 10, 11, 13, 14, 17, 18
                ),
                "order_estimated_delivery_date": add_random_offset(
                    purchased_at, 10, 10, 10, 10
                ),
            }
        )
    referenced_order_ids = [*order_ids, "ghost", *["o1"] * 20]
    items = [
        {
            "order_id": choice(referenced_order_ids),
            "order_item_id": choice(
                ["1", " 2 ", "+3", "-4", "007", "1a", "1.0", "2147483648", None]
            ),
            "product_id": choice([*product_ids, "unlisted"]),
            "seller_id": choice([*seller_ids, "unlisted"]),
            "shipping_limit_date": add_random_offset(choice(purchase_timestamps), 2),
            "price": choice(AMOUNTS),
            "freight_value": choice([0.0] * 8 + AMOUNTS),
        }
        for _ in range(420)
    ]
    payments = [
        {
            "order_id": choice(referenced_order_ids),
            "payment_sequential": choice([1, 2, None]),
            "payment_type": choice(
                ["voucher", " VOUCHER ", "boleto", "credit_card", "é", "", None]
            ),
            "payment_installments": choice([1, 3, 0, -1, None]),
            "payment_value": choice(AMOUNTS),
        }
        for _ in range(420)
    ]

    # Add a zero-revenue month, and payments that differ from the order total by exactly 5% and just under.
    for order_id, price, payment_value, purchase_date in (
        ("free", 0.0, 0.05, "2023-10-10"),
        ("at_limit", 20.2, 19.19, "2023-11-10"),
        ("in_limit", 20.2, 19.2, "2023-11-10"),
    ):
        order_key = {"order_id": order_id}
        orders.append(
            order_key
            | {
                "customer_id": "c2",
                "order_purchase_timestamp": parse_utc_timestamp(purchase_date),
            }
        )
        items.append(order_key | {"price": price, "freight_value": 0.0})
        payments.append(
            order_key | {"payment_type": "boleto", "payment_value": payment_value}
        )

    return {
        "raw_orders": orders,
        "raw_order_items": items + items[:25],
        "raw_order_payments": payments + payments[:25],
        "raw_order_reviews": [
            {
                "review_id": choice(make_ids("r", 20)),
                "order_id": choice(referenced_order_ids),
                "review_score": choice([1, 2, 3, 5, 5, 0, 10, None]),
                "review_comment_title": choice(TEXTS),
                "review_comment_message": choice([*TEXTS, "long words, " * 2000]),
                "review_answer_timestamp": choice([*purchase_timestamps[:2], None]),
            }
            for _ in range(400)
        ],
        "raw_customers": [
            {
                "customer_id": customer_id,
                "customer_unique_id": choice(customer_unique_ids),
                "customer_zip_code_prefix": choice(zip_codes[:6] * 3 + zip_codes),
                "customer_city": choice(CITIES),
                "customer_state": choice(STATES),
            }
            for customer_id in customer_ids
        ],
        "raw_sellers": [
            {
                "seller_id": seller_id,
                "seller_zip_code_prefix": choice(zip_texts[:5] + zip_texts),
                "seller_city": choice(CITIES),
                "seller_state": choice(STATES),
            }
            for seller_id in seller_ids
        ],
        "raw_products": [
            {
                "product_id": product_id,
                "product_category_name": choice(categories),
                "product_weight_g": choice([0, 250, None]),
            }
            for product_id in product_ids
        ],
        "raw_category_translation": [
            {
                "product_category_name": f"kind{i}",
                "product_category_name_english": english_name,
            }
            for i, english_name in enumerate(
                ["toys", "toys", None, "Tools", "étagères"]
            )
        ],
        "raw_geolocation": [
            {
                "geolocation_zip_code_prefix": choice(zip_texts),
                "geolocation_lat": choice(
                    ["-23.5", " -2.05e1 ", "10", "-23,5", "NaN", None]
                ),
                "geolocation_lng": choice(["-46.6", "-40", "46.6", "-", None]),
                "geolocation_city": choice(CITIES),
                "geolocation_state": choice(STATES),
            }
            for _ in range(200)
        ],
    }
