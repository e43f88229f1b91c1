"""Small edge-case tables with nulls, ties, duplicates, skewed keys and boundary values.

All data, including the deliberately malformed JSON and text, is synthetic.
"""

import math
import random
import re
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallywell.sources.catalog import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

NULL_AND_NON_FINITE = [None, math.nan, math.inf, -math.inf]
FLAGS = [True, False, True, False, None]
HOT_USER = 7

PROPS = [
    None,
    "",
    "{}",
    "[]",
    "null",
    '{"sku":"K-1","amount":12.5}',
    ' {"amount":1e2,"sku":""} ',
    '{"sku":7,"amount":"12.5"}',
    '{"sku":"K-2","amount":-3}',
    '{"SKU":"K-3","Amount":1}',
    '{"banner":{"sku":"K-4","amount":2}}',
    '{"sku":["K-5"],"amount":{"x":1}}',
    '{"sku":null,"amount":true}',
    '{"sku":"ё\\n\\"🍕"}',
    '{"sku":"K-6"',
    '{"sku":"K-7"} and more',
    '{"sku":"K-8"},{"sku":"K-9"}',
    "{'sku':'K-10'}",
    '[{"sku":"K-11"}]',
]

FREE_TEXTS = [
    *(None, "", " ", "NULL", "null", "\\N", "\\", '"', '""', '\\"', ",", '",', "#note"),
    *("one\ntwo", "one\r\ntwo", "\r", " padded\t", "«Ёж» 🍕", "long " * 5000),
]


class _RandomDataGenerator(random.Random):
    def one(self, *values):
        return self.choice(values)

    def mostly(self, default, *alternatives, share=0.15):
        return self.choice(alternatives) if self.random() < share else default

    def user(self) -> int:
        return self.mostly(self.randint(-5, 240), HOT_USER, share=0.34)

    def day(self, start_date: date, days: int) -> date:
        return start_date + timedelta(days=self.randrange(days))

    def moment(self, start_date: date, days: int) -> datetime:
        seconds = self.one(0, 9000, 9000, 43200, 86399.999999, self.randrange(86400))
        return datetime.combine(
            self.day(start_date, days), datetime.min.time()
        ) + timedelta(0, seconds)

    def app_moment(self) -> datetime:
        return self.one(
            self.moment(date(2023, 12, 18), 24),
            self.moment(date(2023, 12, 18), 24),
            self.moment(date(2024, 1, 28), 70),
        )

    def arrival(self, ts: datetime) -> datetime:
        delay_hours = self.mostly(self.one(0, 1, 30), -1, 72, 73, 720, 721, share=0.3)
        return ts + timedelta(hours=delay_hours, microseconds=self.mostly(0, 1, -1))

    def money(self, *amounts) -> Decimal | None:
        amount = self.choice(amounts)
        return (
            None if amount is None else Decimal(str(amount)).quantize(Decimal("0.01"))
        )

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        return [
            *rows,
            *self.choices(rows, k=len(rows) // 8),
            *[rows[0]] * (len(rows) // 3),
        ]


def _generate_app_log(dice: _RandomDataGenerator, size: int) -> list[tuple]:
    event_types = ["main_screen", "product_page", "cart", "purchase"] * 3 + [
        "post",
        "Cart",
        "",
        None,
    ]
    rows = {}
    for _ in range(12 * size):
        ts = dice.mostly(dice.app_moment(), datetime(1970, 1, 1), share=0.01)
        key = dice.randint(-20, 40 * size), dice.arrival(ts)
        user_id = dice.mostly(dice.user(), None, share=0.05)
        platform = dice.mostly("ios", "web", "", None)
        rows[key] = (
            key[0],
            user_id,
            ts,
            key[1],
            dice.choice(event_types),
            platform,
            dice.choice(PROPS),
        )
    return dice.with_copies(list(rows.values()))


def _generate_visits(dice: _RandomDataGenerator, size: int) -> list[tuple]:
    return dice.with_copies(
        [
            (
                visit_id,
                dice.user(),
                dice.app_moment(),
                dice.one("mail", "mail", "video", "Video", "organic", None),
                dice.one("phone", "phone", "tv", "", None),
                dice.one("DE", "US", None),
            )
            for visit_id in range(-3, 2 * size)
        ]
    )


def _generate_purchases(dice: _RandomDataGenerator, size: int) -> list[tuple]:
    return dice.with_copies(
        [
            (
                order_id,
                dice.user(),
                dice.app_moment(),
                dice.money(0, 9.99, 10, dice.randrange(900)),
            )
            for order_id in range(4 * size)
        ]
    )


def _generate_ad_costs(dice: _RandomDataGenerator, size: int) -> list[tuple]:
    return dice.with_copies(
        [
            (
                line_id,
                dice.app_moment().date(),
                dice.one("mail", "video", "radio", ""),
                dice.one(1, 2, 3, None),
                dice.money(0, 10, -10, 33.33, 100),
            )
            for line_id in range(size)
        ]
    )


def _generate_enrolments(dice: _RandomDataGenerator, size: int) -> list[tuple]:
    arms_by_test = {
        "recommender": "A B",
        "checkout": "A B",
        "fonts": "A1 A2 B",
        "Fonts": "C",
    }
    user_ids = dice.sample(range(-5, 250), min(size, 250))
    rows = []
    for user_id in [*user_ids, *dice.choices(user_ids, k=len(user_ids) // 6)]:
        test_name, arm = "checkout", "B"
        if user_id != HOT_USER:
            test_name = dice.mostly(
                dice.one("recommender", "checkout", "fonts"), "Fonts"
            )
            arm = dice.mostly(
                dice.one(*arms_by_test[test_name].split()), "b", share=0.05
            )
        rows.append((user_id, test_name, arm, dice.day(date(2023, 12, 17), 11)))
    return dice.with_copies(rows)


def _generate_card_events(dice: _RandomDataGenerator, size: int) -> list[tuple]:
    rows = []
    for event_id in range(-3, 2 * size):
        ts = dice.moment(date(2024, 2, 27), 34)
        rows.append(
            (
                event_id * dice.one(1, 1, 2**40),
                ts,
                dice.arrival(ts),
                dice.mostly(dice.user(), None),
                dice.randrange(9),
                dice.one("show", "click"),
                dice.one("Книги, стихи", 'Say "hi"', "two\r\nlines", "", None),
                dice.one("Авто", " Авто ", "NULL", None),
                dice.one("18-24", "55+", None),
            )
        )
    return dice.with_copies(rows)


def _generate_games(dice: _RandomDataGenerator, size: int) -> list[tuple]:
    edge_case_scores = (None, "tbd", " 7", "7.", "100", "7\n", "07")
    rows = []
    for game_id in range(size):
        platform = dice.mostly(
            dice.one("Box", "box", "Ящик", None), "Flat", "Even", f"P{game_id}"
        )
        score = dice.mostly(f"{dice.uniform(0, 10):.1f}", *edge_case_scores)
        rows.append(
            (
                game_id,
                dice.one("Title", None),
                platform,
                dice.one("Action", "Puzzle", "Racing", "Sport", "Quiz", "", None),
                dice.one(2011, 2018, 2019, 2020, 2022, 2023, 2023, None),
                *(dice.money(0, 5, 5, None, dice.randrange(99)) for _ in range(2)),
                dice.money(0, None),
                dice.money(0.1, 0.2, None),
                dice.mostly(dice.randrange(101), None),
                "7.1" if platform in ("Flat", "Even") else score,
                dice.one("0+", "18+", None),
            )
        )
    return rows


def _generate_venues(dice: _RandomDataGenerator, size: int) -> list[tuple]:
    names = [
        "Ёлка",
        "ЕЛКА ",
        "«елка»",
        "Елки",
        "ёлка 2",
        "елка2",
        "A_b",
        "ab",
        "𝐀b",
        "🍕",
        "",
        None,
    ]
    date_strings = [
        "2020-02-29",
        "2023-02-29",
        " 31.12.1900",
        "31.12.1899",
        "2020-1-5",
        "2019",
        "",
    ]
    streets = [
        "ул. Мира",
        "улица\xa0мира",
        "ул ул",
        "Улитки",
        "бул",
        "—",
        *map(str, range(14)),
    ]
    return [
        (
            venue_id,
            dice.one(
                dice.choice(names), "".join(dice.choices("abя", k=dice.randint(1, 7)))
            ),
            dice.mostly(dice.one("кафе", "Кафе", "бар"), None, f"own {venue_id % 3}"),
            dice.mostly(
                f"Город, {dice.choice(streets)}{dice.one(', 1', '')}", None, "", "Город"
            ),
            dice.mostly(
                round(dice.uniform(55.72, 55.78), 2),
                0,
                -0.005,
                90,
                91,
                *NULL_AND_NON_FINITE,
            ),
            dice.mostly(
                round(dice.uniform(37.6, 37.7), 3),
                0.0,
                0.0,
                -180.0,
                *NULL_AND_NON_FINITE,
            ),
            dice.mostly(dice.one(3.1, 4.0, 4.3, 5.0), *NULL_AND_NON_FINITE),
            dice.money(0, -1, 350, 999.99, 1200, None),
            dice.choice(FLAGS),
            dice.one(
                "35",
                " 007 ",
                "-4",
                "+4",
                "35.0",
                "\t5",
                "5\n",
                "2147483648",
                "٣",
                " ",
                None,
            ),
            dice.choice(date_strings),
            dice.one("1", "ДА", "False ", "нет", "y", "  ", None),
            dice.choice(FREE_TEXTS),
        )
        for venue_id in range(size)
    ]


def _generate_listings(dice: _RandomDataGenerator, size: int) -> list[tuple]:
    edge_case_prices = (Decimal(0), Decimal(-1), Decimal(90), None)
    apartments = []
    for _ in range(size):
        village = f"{dice.one('Село', 'сёло')} {dice.randrange(13)}"
        apartments.append(
            (
                dice.mostly(dice.one("Лумоград", village), "ЛУМОГРАД ", "", "—", None),
                dice.mostly(dice.money(dice.randrange(30, 60) / 10), *edge_case_prices),
                dice.mostly(
                    dice.one(20.0, 30.0, 39.9, 55.5),
                    0.0,
                    -0.0,
                    -7.0,
                    *NULL_AND_NON_FINITE,
                ),
                dice.mostly(
                    round(dice.uniform(9, 40), 1), *NULL_AND_NON_FINITE, share=0.05
                ),
                dice.mostly(dice.one(6.0, 7.9, 8.0), *NULL_AND_NON_FINITE, share=0.05),
                dice.mostly(dice.randrange(3), None, dice.randrange(4, 30)),
                dice.mostly(dice.randint(-1, 5), None),
                dice.one(5, 9, None),
                dice.one(2.7, 2.7, 2.55, 27.0, *NULL_AND_NON_FINITE),
                dice.one(1, None),
                dice.mostly(
                    dice.one(0.0, 1.0, 1.5, 2.999, 5.0, 6.1), -1.0, *NULL_AND_NON_FINITE
                ),
                dice.mostly(dice.randrange(12), None),
            )
        )
    return [
        (
            listing_id,
            dice.day(dice.one(date(2020, 12, 27), date(2023, 3, 27)), 9),
            *apartment,
        )
        for listing_id, apartment in enumerate(dice.with_copies(apartments))
    ]


def _build_bank_clients(dice: _RandomDataGenerator, size: int) -> list[tuple]:
    rows = []
    for client_id in range(2 * size):
        churned = dice.random() < 0.4
        rows.append(
            (
                client_id,
                dice.mostly(
                    dice.one("Север", None), "север", "", f"town {client_id % 9}"
                ),
                dice.one("F", "M", "M", "m", None),
                dice.mostly(dice.randint(20, 70), -3, None, share=0.08),
                dice.mostly(600 + dice.randint(-9, 9) * (3 if churned else 1), None),
                dice.mostly(
                    dice.money(0, 0.1, -5), *map(dice.money, (499999.99, 500000, None))
                ),
                dice.mostly(dice.money(dice.randint(1, 11) / 10), None),
                dice.mostly(dice.randint(1, 4), None),
                dice.one(True, True, None),
                dice.choice(FLAGS),
                churned,
            )
        )
    return rows


def _build_investments(dice: _RandomDataGenerator, size: int) -> list[tuple]:
    return [
        (
            investment_id,
            dice.randrange(25),
            dice.mostly(dice.randrange(12), 1, share=0.4),
            dice.mostly(dice.randrange(40), 1, share=0.4),
            dice.one("seed", " Seed ", "", "посев 🌱", None),
            dice.mostly(dice.day(date(2019, 12, 25), 14), None, share=0.3),
            dice.money(0, -1, 0.01, 1500.5, 9999999999999.99, None, None),
            dice.one("software", None),
        )
        for investment_id in range(size)
    ]


def _build_books(dice: _RandomDataGenerator, size: int) -> list[tuple]:
    dates = [
        date(1999, 12, 31),
        date(2000, 1, 1),
        date(2023, 12, 31),
        date(2024, 1, 1),
        None,
    ]
    return [
        (
            book_id,
            dice.one("Title", ""),
            dice.one(1, 2, None),
            dice.one(
                "O'Lumo Press", "o'lumo press", f"Small {dice.randrange(30)}", None
            ),
            dice.one(0, 49, 50, 700, None),
            dice.choice(dates),
        )
        for book_id in range(size)
    ]


TABLE_BUILDERS = {
    "app_log": _generate_app_log,
    "visits": _generate_visits,
    "purchases": _generate_purchases,
    "ad_costs": _generate_ad_costs,
    "enrolments": _generate_enrolments,
    "card_events": _generate_card_events,
    "games": _generate_games,
    "venues": _generate_venues,
    "listings": _generate_listings,
    "bank_clients": _build_bank_clients,
    "investments": _build_investments,
    "books": _build_books,
}


def write_table(
    data_dir: Path, name: str, rows: list[tuple], num_files: int = 3
) -> None:
    """Write a raw table as multiple Parquet files so that Spark reads it in multiple tasks."""
    columns = re.findall(r"(\w+) (\w+(?:\(\d+,\d+\))?)", SCHEMAS[name])
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in columns])
    (data_dir / f"{name}.parquet").mkdir(parents=True)
    for file_index in range(num_files):
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows[file_index::num_files]
        ]
        table = pa.Table.from_pylist(records, schema)
        pq.write_table(table, data_dir / f"{name}.parquet" / f"{file_index}.parquet")


def write_edge_case_tables(data_dir: Path, size: int = 300, seed: int = 1) -> str:
    """Write all raw tables with row counts scaled by ``size``; size 0 writes empty tables."""
    for name, build_rows in TABLE_BUILDERS.items():
        rng = _RandomDataGenerator(f"{name} {seed}")
        rows = build_rows(rng, size) if size else []
        rng.shuffle(rows)
        write_table(data_dir, name, rows)
    return str(data_dir)
