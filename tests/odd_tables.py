"""Generate small random tables with ties, nulls, duplicates, orphaned keys and boundary values.

All data is synthetic, including the malformed API responses and CSV lines.
"""

import csv
import io
import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

LAST_UPDATE = datetime(2022, 1, 20)
TEXTS_NEEDING_QUOTES = ['a "b", c', "x\\", "two\nlines", "cr\r\nlf"]
TEXTS = ["Ann", "ann", " Ann ", "", "Zoë", "雲", "🛒", "￮", *TEXTS_NEEDING_QUOTES]
AMOUNTS = [
    None,
    *map(Decimal, ["0.00", "0.10", "0.20", "2.99", "2.99", "-2.99", "99999.99"]),
]
BAD_DATES = ["2022-02-30", "2022-8-9", " 2022-08-09", "2022-08-09\n", ""]
DATE_STRINGS = ["2022-08-09", "2022-07-31", *BAD_DATES]
# Report boundaries, a Sunday night, and a time in New York's daylight saving (DST) gap.
TIMESTAMPS = [
    datetime(2022, 3, 13, 2, 30),
    datetime(2022, 6, 3),
    datetime(2022, 7, 31, 23, 30),
    datetime(2022, 8, 29),
    datetime(2022, 9, 1),
]
TIME_DELTAS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, 1e-6, -1e-6, 59, 60, 1800, 3600, 86400)
]
MALFORMED_BODIES = [
    None,
    "",
    "<html>",
    '[{"client": "A',
    "[1] x",
    "[][]",
    "7",
    "[{'price': None}]",
]
OBJECT_BODIES = [
    '{"message": "end"}',
    '\n {"message": null}',
    '{"error": {"message": 1}}',
    "{}",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    return (
        _generate_catalogue_tables(rng)
        | _generate_rental_tables(rng)
        | _generate_sales_tables(rng)
        | {"csv_lines": _generate_csv_dumps(rng)}
    )


def _generate_catalogue_tables(rng: Random) -> dict[str, list[tuple]]:
    def random_text():
        return rng.choice([*TEXTS, None])

    category_names = [
        "Children",
        "Children",
        "children",
        "Children ",
        None,
        "",
        "007",
        "Drama",
        "Unused",
    ]
    return {
        "category": [
            (key, name, LAST_UPDATE) for key, name in enumerate(category_names, start=1)
        ],
        "film": [
            (
                key,
                random_text(),
                random_text(),
                2016 + key % 7,
                rng.choice([None, 0, 3]),
                None,
                LAST_UPDATE,
            )
            for key in range(1, 25)
        ],
        "actor": [
            (key, random_text(), rng.choice(["Lee", None]), LAST_UPDATE)
            for key in range(1, 31)
        ],
        "film_actor": [
            (rng.randint(0, 26), rng.randint(0, 20), LAST_UPDATE) for _ in range(90)
        ],
        "film_category": [
            (rng.randint(0, 20), rng.randint(0, 8), LAST_UPDATE) for _ in range(60)
        ],
        "renter": [
            (
                key,
                None,
                None,
                random_text(),
                random_text(),
                random_text(),
                None,
                LAST_UPDATE,
            )
            for key in range(1, 12)
        ],
    }


def _generate_rental_tables(rng: Random) -> dict[str, list[tuple]]:
    def random_id(max_id: int):
        return rng.choice([None, *range(max_id + 1)])

    def add_jitter(timestamp: datetime | None):
        if timestamp is None or rng.random() < 0.08:
            return None
        return timestamp + rng.choice(TIME_DELTAS) + rng.choice(TIME_DELTAS)

    rentals = [
        (
            key,
            add_jitter(timestamp),
            random_id(44),
            random_id(12),
            add_jitter(rng.choice([*TIMESTAMPS, None])),
            1,
            timestamp,
        )
        for key in range(1, 200)
        for timestamp in [rng.choice(TIMESTAMPS)]
    ]
    payments = [
        (
            key,
            random_id(12),
            random_id(2),
            rental[0],
            rng.choice(AMOUNTS),
            add_jitter(rental[1]),
            updated_at,
        )
        for key in range(1, 400)
        for rental in [
            rng.choice(
                [*rentals, *rentals[:5] * 20, (None, LAST_UPDATE), (0, LAST_UPDATE)]
            )
        ]
        for updated_at in [rng.choice(TIMESTAMPS) + rng.choice(TIME_DELTAS)]
    ]
    return {
        "inventory": [
            (key, random_id(18), random_id(2), LAST_UPDATE) for key in range(1, 50)
        ],
        "rental": rentals,
        "payment": payments + rng.choices(payments, k=60),
    }


def _generate_sales_tables(rng: Random) -> dict[str, list[tuple]]:
    days = [date(2022, 8, 8) + timedelta(days=offset) for offset in range(4)]
    fetches = [
        (
            feed_id,
            day,
            page,
            rng.choice(TIMESTAMPS),
            _generate_response_body(rng, is_last=page == num_pages),
        )
        for feed_id in range(1, 9)
        for day in days
        for num_pages in [rng.choice([1, 2, 3, 4, 12])]
        for page in range(1, num_pages + rng.choice([1, 1, 1, 3]))
        for _ in range(rng.choice([0, *[1] * 10, 2, 2, 6]))
    ]
    rng.shuffle(fetches)
    responses = [(fetch_id, *fetch) for fetch_id, fetch in enumerate(fetches)]
    archive = [
        (
            rng.choice([1, 2, 3, 10]),
            days[-1] - timedelta(days=rng.choice([0, 1, 2, 9, 10, 11, 30, 45, 70])),
            rng.choice([*TEXTS, None]),
            rng.choice([*DATE_STRINGS, None]),
            rng.choice([*TEXTS[:5], None]),
            rng.choice([None, 0, -1, 1, 1, 2, 2, 3, 70000, 2**31 - 1, -(2**31)]),
        )
        for _ in range(400)
    ]
    return {
        "api_replies": responses + rng.choices(responses, k=30),
        "purchase_archive": archive
        + archive[:20]
        + [(11, days[0], "Zero", None, "Free", 0)],
    }


def _generate_response_body(rng: Random, is_last: bool) -> str | None:
    if rng.random() < 0.1:
        return rng.choice(MALFORMED_BODIES)
    if rng.random() < (0.9 if is_last else 0.03):
        return rng.choice(OBJECT_BODIES)
    page = [_generate_page_element(rng) for _ in range(rng.choice([0, 1, 2, 5]))]
    json_options = {"indent": rng.choice([None, 1]), "ensure_ascii": rng.random() < 0.5}
    return rng.choice(["", " \n"]) + json.dumps(page, **json_options)


def _generate_page_element(rng: Random) -> object:
    if rng.random() < 0.06:
        return rng.choice([None, 5, '{"price": 1}', [1], True, {}])
    record = {
        "client": rng.choice([*TEXTS, "New", "new "]),
        "purchase_date": DATE_STRINGS[0],
        "product": rng.choice(TEXTS[:2]),
        "price": rng.choice([1, 1, 2, 2**31 - 1, -(2**31)]),
    }
    if rng.random() < 0.15:
        key = rng.choice([*record, "price", "Price", "message", "year", "a.b", ""])
        record[key] = rng.choice(
            [None, "310", 2**31, 10**25, 1.0, 2.5, True, [1], {"a": "b"}]
        )
    items = rng.sample(list(record.items()), len(record))
    return dict(items[rng.random() < 0.04 :])


def _generate_csv_dumps(rng: Random) -> list[tuple]:
    noon_utc = "2022-01-20 12:00:00.000000 +00:00"
    timestamps = [
        noon_utc,
        noon_utc,
        "2022-01-20 07:00:00.000000 -05:00",
        "2022-03-13 08:00:00.000001 +05:30",
    ]
    texts = [text for text in TEXTS if "\n" not in text]

    def generate_address() -> list:
        fields = [
            rng.choice([*range(30), "", "n/a", "007", 2**63]),
            rng.choice(texts),
            rng.choice(texts),
            rng.choice([*range(8), "", "+3", "1.0"]),
            rng.choice(["00407", "", "12345678901"]),
            rng.choice(["1.50", "-2", ".5", "", "", "1", "NaN"]),
            rng.choice(
                [*timestamps * 3, "", "2022-02-30 12:00:00.000000 +00:00", "2022-01-20"]
            ),
            "",
        ]
        return fields[: rng.choice([*[7] * 12, 2, 6, 8])]

    tables = {
        "address": (
            "address_id,address,district,city_id,postal_code,delivery_fee,last_update",
            generate_address,
        ),
        "city": (
            "city_id,city,country_id,last_update",
            lambda: [rng.randint(1, 6), "Town", rng.choice([0, 1, 2, 3, ""]), noon_utc],
        ),
        "country": (
            "country_id,country,last_update",
            lambda: [rng.randint(1, 3), rng.choice(texts), noon_utc],
        ),
        "language": (
            "language_id,name,last_update",
            lambda: [2**31, "Padded   ", noon_utc],
        ),
        "store": (
            "store_id,manager_staff_id,address_id,last_update",
            lambda: [1, "", "1.5"],
        ),
        "staff": (
            "staff_id,active,picture",
            lambda: [1, rng.choice(["TRUE", "false"]), "0x1F"],
        ),
    }
    return [
        (
            f"{name}/{dump}.csv",
            name,
            line_no,
            _format_csv_line(generate_fields()) if line_no > 1 else header,
        )
        for name, (header, generate_fields) in tables.items()
        for dump in ["2022-08-01_00000", "2022-08-01_00001", "2022-08-08_00000"]
        for line_no in range(1, 60 if name == "address" else 6)
    ]


def _format_csv_line(fields: list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()
