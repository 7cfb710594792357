"""Synthetic marketplace data with a high rate of the edge cases that the exports allow.

All ids, texts and deliberately corrupted values here are invented for the tests.
"""

import random
from datetime import datetime, timedelta

# Valid timestamps at calendar and daylight saving time boundaries, followed by malformed ones.
EDGE_CASE_TIMESTAMPS = [
    None,
    " 2023-03-12 02:30:00 ",
    "2023-11-05 01:30:00",
    "2024-02-29 23:59:59",
    "1582-10-10 00:00:00",
    "1969-12-31 23:59:59",
    "",
    "N/A",
    "2023-02-29 10:00:00",
    "2023-01-05",
    "2023-1-5 10:00:00",
    "2023-01-05T10:00:00",
    "2023-01-05 24:00:00",
    "2023-01-05 10:00:60",
    "2023-01-05 10:00:00.5",
    "2023-01-05 10:00:00\n",
    "\t2023-01-05 10:00:00",
    "0000-01-01 00:00:00",
]
EDGE_CASE_AMOUNTS = [
    None,
    "",
    "-5",
    "-0.5",
    "0",
    " 7.5 ",
    "007",
    "12,50",
    "1e2",
    "+3",
    "1.234",
    ".5",
    "5.",
]
EDGE_CASE_INTEGERS = [
    None,
    "",
    "0",
    "-1",
    "10",
    " 3 ",
    "03",
    "4.0",
    "five",
    "+2",
    "1234567890",
    "٣",
]
STATES = ["AA"] * 8 + ["BB"] * 4 + ["CC", "CC", "aa", "AA ", "", "É", None]
PAYMENT_TYPES = (
    ["card"] * 8 + ["voucher"] * 3 + ["gift card", "gift-card", "Voucher", "", None]
)
STATUSES = ["delivered"] * 30 + [
    "created",
    "approved",
    "shipped",
    "canceled",
    "Delivered",
    None,
]
CSV_FIELDS = ["", "5", " 4 ", "007", "NA", '"null"', "na"]
CSV_FIELDS += ['"a,b"', '"x\r\ny"', '"""q"""', "c\\", '""']
MALFORMED_CSV_FIELDS = ['"open', 'a"b', '"a"b', "a\nb", "a\r", ' "a"', ",,,,,,,"]


def generate_edge_case_tables(
    seed: int, order_count: int = 2500
) -> dict[str, list[dict]]:
    """Generate all raw tables, with one hot key each for user, customer, order, seller, product."""
    rng = _RandomDataGenerator(seed, order_count)
    order_ids = [str(index) for index in range(order_count + 50)]
    orders = [rng.order(order_id) for order_id in order_ids[:order_count]]
    updates = [rng.update(index, order_ids[-400:]) for index in range(900)]

    def generate_child_rows(make_row, rows_per_order: float) -> list[dict]:
        count = int(order_count * rows_per_order)
        rows = [
            make_row(rng.hot_or(order_ids[0], order_ids, 0.1)) for _ in range(count)
        ]
        return rows + rng.sample(rows, count // 20)

    return {
        "raw_orders": orders,
        "raw_customers": [
            rng.customer(key) for key in order_ids if rng.random() < 0.97
        ],
        "raw_order_items": generate_child_rows(rng.item, 2.5),
        "raw_order_payments": generate_child_rows(rng.payment, 1.8),
        "raw_order_reviews": generate_child_rows(rng.review, 1.8),
        "raw_products": [
            {
                "product_id": f"p{n}",
                "product_category_name": rng.choice([*"abcdefg", "a ", None]),
            }
            for n in range(55)
        ],
        "raw_sellers": [
            {"seller_id": f"s{n}", "seller_state": rng.choice(STATES)}
            for n in range(56)
        ],
        "category_translation": [
            {"product_category_name": local, "product_category_name_english": english}
            for local, english in zip(
                "abcdef", ["toys", "toys", "unknown", None, "é", "Books"]
            )
        ],
        "order_updates": updates + rng.choices(updates, k=100) + updates[:1] * 300,
        "review_csv_records": [rng.record(record_id) for record_id in range(600)],
        "order_closures": [
            {
                "closure_id": n,
                "order_id": key,
                "closed_at": rng.time(key, rng.randint(0, 30)),
            }
            for n, key in enumerate(rng.choices(order_ids, k=2000))
        ],
    }


class _RandomDataGenerator(random.Random):
    def __init__(self, seed: int, order_count: int):
        super().__init__(seed)
        self._users = [f"u{n}" for n in range(order_count // 2)] + [
            "",
            "é",
            "\U0001f600",
            "～",
        ]

    def hot_or(self, hot_key, keys, hot_key_rate: float = 0.2):
        return hot_key if self.random() < hot_key_rate else self.choice(keys)

    def mostly(self, default, edge_cases):
        return self.choice(edge_cases) if self.random() < 0.06 else default

    def time(self, order_id: str, half_days: int) -> str | None:
        """Generate a timestamp in 12-hour steps, so ties and exact boundary values are common."""
        base_time = datetime(2023, 1, 1) + timedelta(
            days=5 * (int(order_id) * 37 % 100)
        )
        return self.mostly(
            str(base_time + timedelta(hours=12 * half_days)), EDGE_CASE_TIMESTAMPS
        )

    def money(self) -> str | None:
        return self.mostly(
            self.choice(["10", "10.00", "10.01", "25.5", "99.99"]), EDGE_CASE_AMOUNTS
        )

    def order(self, order_id: str) -> dict:
        return {
            "order_id": order_id,
            "customer_id": self.mostly(order_id, [None, "0", "0", "nobody"]),
            "order_status": self.choice(STATUSES),
            "order_purchase_timestamp": self.time(order_id, self.randint(0, 2)),
            "order_approved_at": self.time(order_id, self.randint(1, 3)),
            "order_delivered_carrier_date": self.time(order_id, self.randint(2, 9)),
            "order_delivered_customer_date": self.time(order_id, self.randint(8, 30)),
            "order_estimated_delivery_date": self.time(order_id, 20),
        }

    def update(self, index: int, order_ids: list[str]) -> dict:
        updated_order = self.order(self.choice(order_ids))
        if self.random() < 0.3:
            updated_order |= {
                "order_status": "shipped",
                "order_delivered_customer_date": None,
            }
        changed_at = datetime(2024, 4, 20) + timedelta(hours=12 * self.randint(0, 6))
        changed_at += timedelta(microseconds=self.choice([0, 0, 250_000]))
        return {
            "update_id": index * 7919 % 1009,
            "changed_at": changed_at,
            **updated_order,
        }

    def customer(self, customer_id: str) -> dict:
        return {
            "customer_id": customer_id,
            "customer_unique_id": self.mostly(
                self.hot_or("reseller", self._users), [None]
            ),
            "customer_state": self.choice(STATES),
        }

    def item(self, order_id: str) -> dict:
        return {
            "order_id": order_id,
            "order_item_id": self.mostly(str(self.randint(1, 4)), EDGE_CASE_INTEGERS),
            "product_id": self.mostly(f"p{self.hot_or(0, range(60), 0.4)}", [None]),
            "seller_id": self.mostly(
                f"s{self.hot_or(0, range(60))}", [None, "", "rare"]
            ),
            "shipping_limit_date": self.time(order_id, self.randint(6, 9)),
            "price": self.money(),
            "freight_value": self.money(),
        }

    def payment(self, order_id: str) -> dict:
        return {
            "order_id": order_id,
            "payment_sequential": self.mostly(
                str(self.randint(1, 3)), EDGE_CASE_INTEGERS
            ),
            "payment_type": self.choice(PAYMENT_TYPES),
            "payment_value": self.money(),
        }

    def review(self, order_id: str) -> dict:
        return {
            "review_id": f"r{self.randint(0, 3000)}",
            "order_id": order_id,
            "review_score": self.mostly(self.choice("123445555"), EDGE_CASE_INTEGERS),
            "review_comment_title": self.choice([None, "x"]),
            "review_comment_message": self.choice(
                [None, "x", 'a "b",\r\n\\', " ", "\n", "NA"]
            ),
        }

    def record(self, record_id: int) -> dict:
        fields = self.choices(CSV_FIELDS, k=self.randint(1, 7))
        if self.random() < 0.05:
            fields[self.randrange(len(fields))] = self.choice(MALFORMED_CSV_FIELDS)
        file_name = f"reviews_{self.randint(0, 60)}.csv"
        return {
            "record_id": record_id,
            "file_name": file_name,
            "record_text": ",".join(fields),
        }
