"""Generate a small synthetic warehouse of edge cases for the tests.

Keys have low cardinality, so ties, duplicates and skewed keys are common. The data includes orphaned foreign
keys, boundary values for data types and validation rules, and deliberately malformed payloads.
"""

from __future__ import annotations

import hashlib
import random
from datetime import date, timedelta

from tests.support import ABSENT, START, make_source_row, to_money, order

# Batch ID -> (start day, number of completed stages). A batch with 4 completed stages is closed.
BATCHES = {
    "b1": (1, 4),
    "b2": (2, 3),
    "b3": (2, 3),
    "b5": (4, 2),
    "b4": (5, 2),
    "b6": (3, 1),
    "b7": (7, 1),
}
EMPTY_BATCHES = {"e0": (9, 0), "e1": (0, 1), "e2": (0, 3)}
CUSTOMERS = (
    ["CU-WALKIN"] * 6
    + ["C-1"] * 6
    + [f"C-{n}" for n in range(2, 14)]
    + ["c-1", "C-1 ", " "]
)
PRODUCTS = ["P-1"] * 5 + [f"P-{n}" for n in range(2, 12)] + ["p-1", "Ｐ-1", "😀"]
ORDERS = (
    ["ORD-1001"] * 30
    + [f"ORD-{n}" for n in range(60)]
    + ["ORD-SCALE-1", " ORD-SCALE-2", "ord-scale-3"]
)
DATE_KEYS = [
    20250901,
    20251130,
    20251231,
    20260101,
    20260107,
    20260131,
    20260201,
    20260228,
    20260301,
]
INVALID_PAYLOADS = [
    None,
    "",
    "7",
    "null",
    '"again"',
    f"[{order()}]",
    order()[:90],
    order() + "}",
    "{}",
]
DEFECTS = {
    "order_id": [ABSENT, None, "", "  ", "\t ", 0, 42, False, [], " ORD-7\t"],
    "sold_at": [
        ABSENT,
        None,
        "2026-02-30",
        "2026-03",
        1772356500,
        {"$date": "x"},
        "2026-03-02",
        "1499-12-31 23:59",
    ],
    "quantity": [
        ABSENT,
        None,
        0,
        -1,
        2.9,
        0.5,
        " 3 ",
        "2.7",
        True,
        False,
        2**31,
        2**31 - 1,
    ],
    "price": [
        ABSENT,
        None,
        -0.001,
        "1.005",
        " 1.5e+2 ",
        "NaN",
        True,
        1e10,
        9999999999.99,
        -3,
    ],
    "discount": [ABSENT, None, -0.01, "5%", 9000],
    "tax": [ABSENT, None, -0.004, "0"],
    "customer": [ABSENT, None, "Ada", [], {}],
    "customer_id": [ABSENT, "", 0, "0", 17, True],
    "customer_name": [
        None,
        "",
        " ",
        "  o'vel-ANN 3rd ",
        "TRẦN gia",
        12,
        "12",
        "false",
        False,
    ],
    "customer_membership": [None, ABSENT, 3],
    "product": [None, [1]],
    "quantity_in_stock": [None, ABSENT, -2, 0, "plenty", "4"],
    "retailer_id": [None, 5, ""],
    "retailer_rating": [None, 5.5, 9.995, "good", -1],
    "street": [[], "1 elm lane", "[]"],
    "payment": [{}, ""],
    "a.b": [{"Deep": {"er": [{"hidden": 1}]}}, 1],
    "a": [{"b": 2}],
}


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "order_docs": _make_source_rows(rng),
        "batch_runs": [
            _make_batch_run(rng, name, *state)
            for name, state in {**BATCHES, **EMPTY_BATCHES}.items()
        ],
        "bronze_orders": [
            _make_bronze_row(rng, bronze_id * 5000) for bronze_id in range(1, 300)
        ],
        "silver_orders": [
            _make_silver_row(rng, silver_id * 5000) for silver_id in range(1, 300)
        ],
        "silver_rejected": [
            _make_rejected_row(rng, rejected_id) for rejected_id in range(1, 120)
        ],
        "fact_sales": [
            _make_fact_row(rng, key)
            for key in sorted({*ORDERS[:70], *ORDERS[-3:], *map(str, range(330))})
        ],
        **_make_dimensions(rng),
    }


def _random_payload(rng: random.Random) -> str | None:
    if rng.random() < 0.06:
        return rng.choice(INVALID_PAYLOADS)
    sold_at = START + timedelta(
        minutes=rng.randrange(200) * 15, microseconds=rng.choice([0, 0, 1])
    )
    fields = {
        "order_id": rng.choice(ORDERS),
        "sold_at": sold_at.replace(tzinfo=None).isoformat()
        + rng.choice(["", "Z", "+07:00", "-03:30"]),
        "price": rng.randrange(5000) / 100,
        "customer_id": rng.choice(CUSTOMERS),
        "customer_name": rng.choice(["Ada Vel", "bo tarn"]),
        "product_id": rng.choice(PRODUCTS),
        "quantity_in_stock": rng.randrange(4),
        "retailer_id": rng.choice(["R-1", "R-1", "R-2", "R-9"]),
        "retailer_name": rng.choice(["Corner Shop", "Depot"]),
    }
    for name in rng.sample(sorted(DEFECTS), rng.choice([0, 0, 1, 1, 2])):
        fields[name] = rng.choice(DEFECTS[name])
    return order(**fields)


def _random_document_id(rng: random.Random) -> str:
    return rng.choice(
        ["", "doc-0", "doc-0", *(f"doc-{rng.randrange(150)}" for _ in range(5))]
    )


def _random_batch_id(rng: random.Random, orphan_batch_id: str) -> str:
    return rng.choice([*BATCHES, orphan_batch_id])


def _random_timestamp(rng: random.Random):
    return START + timedelta(
        hours=rng.randrange(-6, 6) * 199, microseconds=rng.choice([0, 0, 500_000])
    )


def _random_measures(rng: random.Random) -> dict:
    return {
        "quantity": rng.choice([1] * 20 + [2, 3, 0, -1, 2**31 - 1]),
        "price": to_money(
            rng.choice([9] * 8 + [3, 2.99, 27, 27.01, 400, 900, 0, -5, "9999999999.99"])
        ),
        "discount": to_money(rng.choice([0] * 9 + [9, 9.01, -1])),
        "tax": to_money(rng.choice([0.5] * 9 + [-0.01])),
    }


def _make_source_rows(rng: random.Random) -> list[dict]:
    rows = [
        make_source_row(
            doc_seq * 3 - 100,
            _random_payload(rng),
            _random_document_id(rng) or rng.choice(["", None]),
            hours,
        )
        for doc_seq, hours in enumerate(
            rng.choices([-30, 0, 1, 47.5, 48, 49, 96.0001, 200, 900], k=500)
        )
    ]
    rows += rng.choices(rows, k=40) + [rows[5]] * 30
    rng.shuffle(rows)
    return rows


def _make_batch_run(
    rng: random.Random, batch_id: str, start_day: int, completed_stages: int
) -> dict:
    started_at = START + timedelta(days=start_day)
    ts_columns = [
        "bronze_completed_at",
        "silver_completed_at",
        "gold_completed_at",
        "finished_at",
    ][:completed_stages]
    count_columns = [
        "extracted_count",
        "silver_accepted_count",
        "silver_rejected_count",
        "gold_loaded_count",
    ]
    return {
        "batch_id": batch_id,
        **dict.fromkeys(["job_name", "source_database", "source_collection"], "orders"),
        "started_at": started_at,
        **dict.fromkeys(ts_columns, started_at + timedelta(minutes=5)),
        "status": rng.choice(["running", "failed", "Success"]),
        **{
            name: rng.randrange(60) if batch_id in BATCHES else 0
            for name in count_columns
        },
    }


def _make_bronze_row(rng: random.Random, bronze_id: int) -> dict:
    payload = rng.choice(
        [_random_payload(rng) or "", _random_payload(rng) or "", order()]
    )
    digest = hashlib.sha256(payload.encode()).hexdigest()
    return {
        "bronze_id": bronze_id,
        "batch_id": _random_batch_id(rng, "only-in-bronze"),
        "mongo_id": _random_document_id(rng),
        "source_collection": "orders",
        "payload": payload,
        "payload_hash": rng.choice([digest] * 9 + ["", "  ", "\t", digest.upper()]),
        "extracted_at": _random_timestamp(rng),
    }


def _make_silver_row(rng: random.Random, silver_id: int) -> dict:
    return {
        "silver_id": silver_id,
        "bronze_id": rng.randrange(330) * 5000,
        "batch_id": _random_batch_id(rng, "only-in-silver"),
        "mongo_id": _random_document_id(rng),
        "payload_hash": "0" * 64,
        "order_id": rng.choice(ORDERS),
        "sold_at": _random_timestamp(rng),
        **_random_measures(rng),
        "customer_id": rng.choice(CUSTOMERS + ["C-new"]),
        "customer_name": rng.choice(["Ada Vel"] * 12 + ["", "\t"]),
        "customer_membership": rng.choice([None, None, "Regular"]),
        "product_id": rng.choice(PRODUCTS + ["P-new"]),
        "product_name": "Plain Mug",
        "product_category": rng.choice([None, "Kitchen"]),
        "quantity_in_stock": rng.choice([None, 3, -1]),
        "retailer_id": rng.choice(["R-1", "R-2", "R-new"]),
        "retailer_name": rng.choice(["Corner Shop"] * 9 + ["  "]),
        "retailer_rating": rng.choice(
            [None, to_money(5), to_money(5.01), to_money(-1)]
        ),
        "street": rng.choice(["1 Elm Lane", "2 Elm Lane", ""]),
        "commune_ward": "North",
        "province_city": "Alder City",
        "payment_type": rng.choice(["Credit", "credit"]),
        "method_provider": "Anycard",
        "cleaned_at": _random_timestamp(rng),
    }


def _make_rejected_row(rng: random.Random, rejected_id: int) -> dict:
    return {
        "rejected_id": rejected_id,
        "bronze_id": rng.randrange(330) * 5000,
        "batch_id": _random_batch_id(rng, "only-in-rejected"),
        "mongo_id": _random_document_id(rng),
        "order_id": rng.choice([None, " ORD-SCALE-9", "ORD-2"]),
        "reject_reason": rng.choice(
            ["missing order_id"] * 3 + ["invalid order fields: tax", "a: b: c", ""]
        ),
        "rejected_at": _random_timestamp(rng),
    }


def _make_fact_row(rng: random.Random, order_id: str) -> dict:
    """Build a fact row. Each foreign key may be its dimension's max key + 1, which a new member must not reuse."""
    return {
        "order_id": order_id,
        "customer_key": rng.choice([3, 3, rng.randrange(1, 19)]),
        "product_key": rng.choice([1, rng.randrange(1, 5), rng.randrange(1, 16)]),
        "retailer_key": rng.choice([1, 1, 1, 1, 2, 4]),
        "address_key": rng.randrange(1, 9),
        "payment_key": rng.choice([1, 1, 2]),
        "date_key": rng.choice(DATE_KEYS),
        **_random_measures(rng),
        "loaded_at": START,
        "batch_id": rng.choice([None, _random_batch_id(rng, "only-in-facts")]),
        "silver_id": rng.choice([None, rng.randrange(330) * 5000]),
    }


def _make_dimensions(rng: random.Random) -> dict[str, list[dict]]:
    days = [date(2025, 9, 1), date(2025, 11, 30), date(2025, 12, 31)]
    days += [date(2026, 1, day) for day in (1, 6, 7, 31)] + [
        date(2026, 2, 1),
        date(2026, 2, 28),
    ]
    streets = [
        "1 Elm Lane",
        "1 ELM  LANE",
        "\t1 elm lane ",
        "1 Élm Lane",
        "1 ÉLM LANE",
        "1 elm lane",
        "1 Elm lane",
    ]
    return {
        "dim_customer": [
            {
                "customer_key": key,
                "customer_id": customer_id,
                "customer_name": "Ada Vel",
                "phone_number": rng.choice(
                    [
                        None,
                        "000-0000",
                        "123456",
                        f"555-010{key // 2}",
                        f"(555) 010{key // 2}",
                    ]
                ),
                "email": rng.choice(
                    [
                        None,
                        "none",
                        f"u{(key + 1) // 2}@a.test",
                        f" U{(key + 1) // 2}@A.test",
                    ]
                ),
            }
            for key, customer_id in enumerate(sorted(set(CUSTOMERS)), 1)
        ],
        "dim_product": [
            {
                "product_key": key,
                "product_id": product_id,
                "product_name": rng.choice(["Plain Mug", "Long Rake", " "]),
                "product_category": rng.choice(
                    [None, "Kitchen", "Kitchen", "Kitchen", "kitchen", "(unknown)"]
                ),
                "quantity_in_stock": rng.choice([None, 3, -1, 2**31 - 1]),
            }
            for key, product_id in enumerate(sorted(set(PRODUCTS)), 1)
        ],
        "dim_retailer": [
            {
                "retailer_key": key,
                "retailer_id": f"R-{key}",
                "retailer_name": "Corner Shop",
            }
            for key in (1, 2, 3)
        ],
        "dim_address": [
            {
                "address_key": key,
                "street": street,
                "commune_ward": "North",
                "province_city": "Alder City",
            }
            for key, street in enumerate(streets, 1)
        ],
        "dim_payment": [
            {"payment_key": 1, "payment_type": "Credit", "method_provider": "Anycard"}
        ],
        "dim_date": [
            {
                "date_key": int(f"{day:%Y%m%d}"),
                "full_date": day,
                "cal_day": day.day,
                "cal_month": day.month,
                "cal_year": day.year,
            }
            for day in days
        ],
    }
