"""Query tests on small synthetic datasets, with manually calculated expected rows."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support import (
    START,
    customer,
    order,
    payment,
    running_ahead,
    format_timestamp,
    update,
    write_tables,
)

DELIVERY_DATE_COL = "order_delivered_customer_date"
CARRIER_DATE_COL = "order_delivered_carrier_date"
ESTIMATED_DATE_COL = "order_estimated_delivery_date"


def timestamp_at(days: float, seconds: int = 0):
    return START + timedelta(days, seconds)


def make_order_item(
    order_id, seller_id, product_id, price, deadline=None, item_id="1"
) -> dict:
    columns = (
        "order_id seller_id product_id price shipping_limit_date order_item_id".split()
    )
    return dict(
        zip(columns, (order_id, seller_id, product_id, price, deadline, item_id))
    )


def shop() -> dict:
    """Build a four-user dataset: Ann reorders on day 90, Bo the same day; March has no orders."""
    buyers = {"a1": "ann", "a2": "ann", "b1": "bo", "b2": "bo", "c1": "cy", "d1": "di"}
    scores = [
        ("a1", "5"),
        ("a1", "4"),
        ("a2", "1"),
        ("b1", "3"),
        ("c1", "2"),
        ("d1", "five"),
    ]
    return {
        "raw_orders": [
            order("a1", 0),
            order("a2", 90),
            order(
                "b1",
                0,
                **{
                    DELIVERY_DATE_COL: format_timestamp(13),
                    CARRIER_DATE_COL: format_timestamp(4),
                }
            ),
            order("b2", 0.25, **{CARRIER_DATE_COL: None}),
            order("c1", 35, **{DELIVERY_DATE_COL: format_timestamp(48, 1)}),
            order("d1", 91, **{ESTIMATED_DATE_COL: None}),
        ],
        "raw_customers": [customer(*pair) for pair in buyers.items()],
        "raw_order_items": [
            make_order_item("a1", "s1", "doll", "10", format_timestamp(2)),
            make_order_item("a1", "s2", "novel", "5", format_timestamp(3), "2"),
            make_order_item("a2", "s1", "doll", "20", format_timestamp(92, -1)),
            make_order_item("b1", "s1", "doll", "15", format_timestamp(3)),
            make_order_item("b1", "s1", "doll", "15", format_timestamp(3)),
            make_order_item("c1", None, "gone", "40"),
        ],
        "raw_order_payments": [
            payment("a1", "15.01", "voucher"),
            payment("a2", "20.02"),
            payment("b1", "29.98"),
            payment("b2", "5.01"),
            payment("c1", "75"),
        ],
        "raw_order_reviews": [
            {"order_id": key, "review_score": score} for key, score in scores
        ],
        "raw_products": [
            {"product_id": name, "product_category_name": name}
            for name in ("doll", "novel")
        ],
        "category_translation": [
            {
                "product_category_name": local_name,
                "product_category_name_english": english_name,
            }
            for local_name, english_name in (("doll", "toys"), ("novel", "books"))
        ],
        "raw_sellers": [
            {"seller_id": seller, "seller_state": "BB"} for seller in ("s1", "s2")
        ],
    }


SHOP_EXPECTED = {
    "fulfillment_cliff": [
        ("Late_Severe", 1, 2, 2),
        ("Late_Small", 1, 3, 3),
        ("OnTime", 2, 2.5, 2.5),
    ],
    "monthly_order_trend": [
        ("2023-01", 3, 2, 2, 50, None, 1 / 3, 3.5),
        ("2023-02", 1, 1, 1, 75, 0.5, 1, 2),
        ("2023-04", 2, 2, 1, 20.02, None, 0, 1),
    ],
    "weekday_handling_speed": [
        (1, False, 4, 2.25, 1.75, 3.15, 0.1),
        (7, True, 1, 1.75, 1.75, 1.75, -0.4),
    ],
    "route_fulfillment": [
        ("BB", "AA", 3, 6, 7.25 / 3, 7, 8, 0),
        (None, "AA", 1, 6, 1.75, 11 + 1 / 86400, 13 + 1 / 86400, 1),
    ],
    "late_order_attribution": [
        ("Late_Severe", "unknown", 2, 1, 75, 2),
        ("Late_Small", "breached", 1, 1, 29.98, 3),
        ("OnTime", "breached", 1, 1 / 3, 20.02, 1),
        ("OnTime", "kept", 1, 1 / 3, 15.01, 4),
        ("OnTime", "unknown", 1, 1 / 3, 5.01, None),
    ],
    "delay_day_score_curve": [
        (-2, 2, 2.5, 0.5, 1, 1),
        (3, 1, 3, 0, 0.5, 0.5),
        (4, 1, 2, 1, 0.5, 0),
    ],
    "cohort_retention": [
        ("2023-01", 0, 2, 2, 1, 50, 25),
        ("2023-01", 1, 2, 0, 0, 0, 25),
        ("2023-01", 2, 2, 0, 0, 0, 25),
        ("2023-01", 3, 2, 1, 0.5, 20.02, 35.01),
        ("2023-02", 0, 1, 1, 1, 75, 75),
        ("2023-02", 1, 1, 0, 0, 0, 75),
        ("2023-02", 2, 1, 0, 0, 0, 75),
        ("2023-04", 0, 1, 1, 1, 0, 0),
    ],
    "repurchase_survival": [
        (0, 4, 0, 1, 0),
        (56, 3, 0, 1, 0),
        (90, 2, 1, 0, 0.5),
        (91, 1, 0, 1, 0.5),
    ],
    "first_experience_repurchase": [
        ("Late_Small", "not_bad", 0, 1, 0, 0, 0),
        ("OnTime", "not_bad", 1, 1, 1, 1, 2),
    ],
    "rfm_segment_summary": [
        (3, 2, 2, 1, 0.25, 34.99, 34.99 / 145.02, 92, 2),
        (4, 1, 4, 1, 0.25, 75, 75 / 145.02, 57, 1),
        (5, 1, 1, 1, 0.25, 0, 0, 1, 1),
        (5, 2, 3, 1, 0.25, 35.03, 35.03 / 145.02, 2, 2),
    ],
    "category_experience": [
        ("books", 1, 5, 1, 1, 0, 4, 0),
        ("toys", 4, 60, 1, 3, 1 / 3, 8 / 3, 1 / 3),
        ("unknown", 1, 40, 0, 1, 1, 2, 1),
    ],
    "product_repurchase_rates": [("doll", 2, 1, 0.5, 1), ("novel", 1, 1, 1, 0)],
    "next_category_transitions": [
        ("books", "toys", 1, 1, 1),
        ("toys", "toys", 1, 1, 1),
    ],
    "seller_sla_audit": [
        ("a1", 1, "s1", 10, timestamp_at(2), timestamp_at(2), 0),
        ("a1", 2, "s2", 5, timestamp_at(3), timestamp_at(2), 0),
        ("a2", 1, "s1", 20, timestamp_at(92, -1), timestamp_at(92), 1),
        ("b1", 1, "s1", 15, timestamp_at(3), timestamp_at(4), 1),
        ("b1", 1, "s1", 15, timestamp_at(3), timestamp_at(4), 1),
        ("c1", 1, None, 40, None, timestamp_at(37), 0),
    ],
    "seller_stats": [("s1", "BB", 3, 60, 0.75), ("s2", "BB", 1, 5, 0)],
    "seller_breach_trend": [
        ("s1", "2023-01", 3, 2, 2 / 3, 3, 2 / 3),
        ("s1", "2023-04", 1, 1, 1, 1, 1),
        ("s2", "2023-01", 1, 0, 0, 1, 0),
    ],
    "dq_payment_mismatch": [
        ("a2", 20.02, 20, 0.02, "overpaid"),
        ("b1", 29.98, 30, -0.02, "underpaid"),
        ("b2", 5.01, 0, 5.01, "no_lines"),
        ("c1", 75, 40, 35, "overpaid"),
    ],
}


def damage() -> dict:
    """Build one order per data quality issue, plus updates that change every first order."""
    return {
        "raw_orders": [
            order("sound", order_approved_at=format_timestamp(0)),
            order(
                "early",
                order_approved_at=format_timestamp(0, -1),
                **{DELIVERY_DATE_COL: format_timestamp(1)}
            ),
            order("hasty", **{CARRIER_DATE_COL: format_timestamp(0)}),
            order("timeless", **{DELIVERY_DATE_COL: "2023-02-30 10:00:00"}),
            order("spelled", order_status="Delivered", **{ESTIMATED_DATE_COL: None}),
        ],
        "raw_customers": [
            customer(name, name) for name in ("sound", "early", "hasty", "spelled")
        ],
        "raw_order_items": [
            make_order_item("sound", "s", "p", "1.50"),
            make_order_item("stray", "s", "p", "-2", "", "0"),
        ],
        "raw_order_payments": [
            *[payment("sound", "3")] * 2,
            payment("spelled", "12,50"),
        ],
        "raw_order_reviews": [
            {"order_id": "sound", "review_score": s} for s in ("0", " 5 ", "6")
        ],
        "order_updates": [
            update(1, 0, order("sound", 1)),
            update(2, 0, order("early", order_status="canceled")),
            update(3, 0, order("spelled")),
            update(4, 0, order("before", customer_id="hasty")),
        ],
    }


DIRTY_DATA_EXPECTED = {
    "dq_source_reconciliation": [
        ("modelled", 3, 2, 6, 1, 1.5),
        ("no_delivery_time", 1, 0, 0, 0, 0),
        ("not_delivered", 1, 1, 0, 0, 0),
        ("unknown_order", 1, 0, 0, 1, -2),
    ],
    "dq_value_audit": [
        ("raw_order_items", "freight_value", 2, 2, 0, 0, 0),
        ("raw_order_items", "order_item_id", 2, 0, 0, 1, 1),
        ("raw_order_items", "price", 2, 0, 0, 1, 1),
        ("raw_order_items", "shipping_limit_date", 2, 1, 1, 0, 0),
        ("raw_order_payments", "payment_value", 3, 0, 1, 0, 2),
        ("raw_order_reviews", "review_score", 3, 0, 0, 2, 1),
        ("raw_orders", "order_approved_at", 5, 0, 0, 0, 5),
        ("raw_orders", CARRIER_DATE_COL, 5, 0, 0, 0, 5),
        ("raw_orders", DELIVERY_DATE_COL, 5, 0, 1, 0, 4),
        ("raw_orders", ESTIMATED_DATE_COL, 5, 1, 0, 0, 4),
        ("raw_orders", "order_purchase_timestamp", 5, 0, 0, 0, 5),
    ],
    "dq_milestone_consistency": [
        ("early", "approved_before_purchase", 1),
        ("early", "delivered_before_carrier", 86400),
        ("hasty", "carrier_before_approved", 21600),
        ("spelled", "time_without_delivered", None),
        ("timeless", "delivered_without_time", None),
    ],
    "dq_stale_first_orders": [
        ("early", "lost_user", "early", timestamp_at(0), None, None),
        ("hasty", "other_order", "hasty", timestamp_at(0), "before", timestamp_at(0)),
        ("sound", "other_time", "sound", timestamp_at(0), "sound", timestamp_at(1)),
        ("spelled", "new_user", None, None, "spelled", timestamp_at(0)),
    ],
}


def sellers() -> dict:
    """Build five active sellers and one with exactly 30 orders; state mean breach rate is 0.5."""
    # seller_id -> (order count, SLA breach count, price per line item)
    seller_specs = {
        "bad": (32, 24, "1"),
        "worse": (32, 32, "2"),
        "large": (32, 32, "4"),
        "good": (32, 0, "3"),
        "plain": (32, 8, "1"),
        "small": (30, 0, "9"),
    }
    return {
        "raw_orders": [order(str(n)) for n in range(32)],
        "raw_order_items": [
            make_order_item(
                str(n),
                seller,
                "p",
                price,
                format_timestamp(1 if n < breach_count else 2),
            )
            for seller, (order_count, breach_count, price) in seller_specs.items()
            for n in range(order_count)
        ],
        "raw_sellers": [
            {"seller_id": seller, "seller_state": "AA"} for seller in seller_specs
        ],
    }


SELLERS_EXPECTED = {
    "seller_segment_summary": [
        ("Bad", 2, 96, 0.875, 2),
        ("Good", 1, 96, 0, 3),
        ("Potential", 1, 128, 1, 1),
        ("Standard", 1, 32, 0.25, 4),
    ],
    "seller_review_queue": [
        ("bad", "AA", 32, 32, 0.75, 0.25, 24, 2),
        ("worse", "AA", 32, 64, 1, 0.5, 32, 1),
    ],
    "breach_concentration": [(5, 2, 0.4, 56, 96, 56 / 96, 96, 0.875)],
}


def under_way() -> dict:
    """Build canceled orders and an undelivered order that stays open despite a closure record."""
    delivery_dates = {
        DELIVERY_DATE_COL: None,
        ESTIMATED_DATE_COL: format_timestamp(0.5),
    }
    undelivered_order = order("lost", order_status="shipped", **delivery_dates)
    return {
        "raw_orders": [
            order("closed", 0.5, order_status="canceled", **delivery_dates),
            order("closed without a record", order_status="canceled", **delivery_dates),
        ],
        "order_updates": [update(1, 108, undelivered_order)],
        "order_closures": [
            {"closure_id": n, "order_id": key, "closed_at": format_timestamp(1.5)}
            for n, key in enumerate(["lost", "closed"])
        ],
        "raw_customers": [customer("lost", "ann")],
        "raw_order_payments": [payment("lost", "7")],
    }


OPEN_ORDERS_EXPECTED = {
    "open_order_backlog": [
        (date(2023, 1, 3), "AA", "approved", 1, 0, 0, 7),
        (date(2023, 1, 3), None, "created", 1, 0, 0, 0),
        (date(2023, 1, 4), "AA", "approved", 1, 1, 0, 7),
        (date(2023, 1, 5), "AA", "shipped", 1, 1, 0, 7),
        (date(2023, 1, 6), "AA", "shipped", 1, 1, 0, 7),
        (date(2023, 1, 7), "AA", "shipped", 1, 0, 1, 7),
    ]
}

EXPECTED_BY_SCENARIO = {
    shop: SHOP_EXPECTED,
    damage: DIRTY_DATA_EXPECTED,
    sellers: SELLERS_EXPECTED,
    under_way: OPEN_ORDERS_EXPECTED,
}
EXPECTED = {
    name: rows
    for results in EXPECTED_BY_SCENARIO.values()
    for name, rows in results.items()
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict[str, list]:
    rows_by_query = {}
    for build_tables, query_names in EXPECTED_BY_SCENARIO.items():
        data_dir = write_tables(tmp_path_factory.mktemp("tiny"), **build_tables())
        with running_ahead(spark, data_dir, list(query_names)) as get_result:
            rows_by_query |= {name: get_result(name).collect() for name in query_names}
    return rows_by_query


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    rows = [
        tuple(float(v) if isinstance(v, Decimal) else v for v in row)
        for row in results[name]
    ]
    assert sorted(rows, key=repr) == [
        tuple(
            pytest.approx(v, rel=1e-12) if type(v) in (int, float) else v for v in row
        )
        for row in EXPECTED[name]
    ]
