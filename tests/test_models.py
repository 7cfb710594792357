"""Test the warehouse models against manually calculated expected values."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from orderlens.frames import create_local_dataframe
from orderlens.operators import orders, users
from orderlens.plans.marketplace import Marketplace
from tests.support import (
    assert_same_table,
    customer,
    collect_by_key,
    order,
    payment,
    format_timestamp,
    write_tables,
)


@pytest.fixture
def market(spark, tmp_path):
    return lambda **tables: Marketplace(spark, write_tables(tmp_path, **tables))


@pytest.fixture
def purchases(market):
    """Return a Marketplace factory taking purchase days per user; each order has a payment of 10."""

    def build_marketplace(days_by_user: dict):
        user_days = [(user, day) for user, days in days_by_user.items() for day in days]
        return market(
            raw_orders=[order(str(n), day) for n, (_, day) in enumerate(user_days)],
            raw_customers=[
                customer(str(n), user) for n, (user, _) in enumerate(user_days)
            ],
            raw_order_payments=[payment(str(n), "10") for n in range(len(user_days))],
        )

    return build_marketplace


def test_order_model_requires_delivered_status_and_valid_delivery_timestamp(market):
    obt_df = market(
        raw_orders=[
            order("kept"),
            order("canceled", order_status="canceled"),
            order("misspelt", order_status="Delivered"),
            order("untimed", order_delivered_customer_date="pending"),
        ]
    ).orders_obt
    assert collect_by_key(obt_df, "order_id", "user_id") == {"kept": None}


def test_one_to_many_joins_do_not_duplicate_orders(market):
    item = {"order_id": "o", "seller_id": "s", "price": "45", "freight_value": "5"}
    obt_df = market(
        raw_orders=[order("o")],
        raw_order_items=[item, item],
        raw_order_payments=[payment("o", "80"), *[payment("o", "10", "voucher")] * 2],
        raw_order_reviews=[
            {"order_id": "o", "review_score": score} for score in ("10", "2", "5")
        ],
    ).orders_obt
    (row,) = obt_df.collect()
    assert (row.items_cnt, row.sellers_cnt, row.items_value, row.gmv) == (2, 1, 90, 100)
    assert (row.freight_ratio, row.avg_item_price) == (0.1, 50)
    assert (row.payment_method, row.is_voucher_user) == ("credit_card+voucher", 1)
    assert (row.review_score, row.has_review) == (2, 1)
    assert (row.approve_hours, row.handling_days, row.shipping_days) == (6, 1.75, 6)
    assert (row.purchase_month, row.purchase_dow) == ("2023-01", 1)


def test_delivery_status_upper_bounds_are_inclusive(market):
    def make_delayed_order(seconds: int) -> dict:
        return order(
            str(seconds), order_delivered_customer_date=format_timestamp(10, seconds)
        )

    no_estimate_order = order("none", order_estimated_delivery_date=None)
    marketplace = market(
        raw_orders=[*map(make_delayed_order, (0, 1, 259200, 259201)), no_estimate_order]
    )
    assert collect_by_key(marketplace.orders_obt, "order_id", "delivery_status") == {
        "0": "OnTime",
        "1": "Late_Small",
        "259200": "Late_Small",
        "259201": "Late_Severe",
        "none": "Late_Severe",
    }
    lenient_df = orders.orders_obt(marketplace.raw.orders, severe_after_days=4)
    assert (
        collect_by_key(lenient_df, "order_id", "delivery_status")["259201"]
        == "Late_Small"
    )


def test_ratios_distinguish_missing_amounts_from_zero(market):
    obt_df = market(
        raw_orders=[order("no_lines"), order("unpaid")],
        raw_order_items=[{"order_id": "unpaid", "price": "5", "freight_value": "1"}],
        raw_order_payments=[payment("no_lines", "10", None)],
    ).orders_obt
    assert collect_by_key(
        obt_df, "order_id", "freight_ratio", "avg_item_price", "gmv", "payment_method"
    ) == {
        "no_lines": (None, None, 10, "unknown"),
        "unpaid": (0, None, 0, "unknown"),
    }


def test_partial_order_model_matches_projection_of_full_model(spark, awkward_market):
    marketplace = Marketplace(spark, awkward_market)
    partial_df = marketplace.orders_with("payments")
    assert "gmv" in partial_df.columns and not {"user_id", "freight_ratio"} & set(
        partial_df.columns
    )
    assert_same_table(partial_df, marketplace.orders_obt.select(partial_df.columns))


def test_first_order_breaks_ties_lexicographically_and_sorts_null_timestamps_last(
    market,
):
    delivered_df = market(
        raw_orders=[order("9"), order("10"), order("0", order_purchase_timestamp=None)],
        raw_customers=[customer(order_id, "u") for order_id in ("9", "10", "0")],
    ).purchases
    assert collect_by_key(
        users.user_first_order(delivered_df), "user_id", "first_order_id"
    ) == {"u": "10"}


def test_bridge_table_deduplicates_categories(market):
    marketplace = market(
        raw_orders=[order("o")],
        raw_customers=[customer("o", "u")],
        raw_order_items=[
            {"order_id": "o", "product_id": p} for p in ("a", "a", "b", "c", None)
        ],
        raw_products=[{"product_id": p, "product_category_name": p} for p in "ab"],
        category_translation=[
            {"product_category_name": "a", "product_category_name_english": "A"}
        ],
    )
    obt_df = marketplace.orders_obt
    items_df = marketplace.items_atomic(obt_df)
    bridge_df = users.first_order_categories(users.user_first_order(obt_df), items_df)
    assert sorted(bridge_df.collect()) == [("u", "A"), ("u", "unknown")]


def test_repurchase_window_covers_days_1_through_90(purchases):
    marketplace = purchases({str(day): [0, day] for day in (0, 1, 90, 91)})
    assert collect_by_key(
        marketplace.user_metrics, "user_id", "repurchase_within_90d", "monetary_90d"
    ) == {
        "0": (0, 20),
        "1": (1, 20),
        "90": (1, 20),
        "91": (0, 10),
    }


def test_users_observed_under_90_days_are_censored(purchases):
    marketplace = purchases({"closed": [0], "open": [1, 90]})
    for model_df in (
        marketplace.user_metrics,
        users.repurchase_window(marketplace.purchases),
    ):
        flags = collect_by_key(
            model_df, "user_id", "eligible_repurchase_90d", "repurchase_within_90d"
        )
        assert flags == {"closed": (1, 0), "open": (0, None)}


def test_repurchase_window_and_ltv_horizons_are_configurable(purchases):
    obt_df = purchases({"u": [0, 30, 31, 200]}).orders_obt
    assert users.repurchase_window(obt_df, days=29).first().repurchase_within_29d == 0
    assert users.ltv_windows(obt_df, horizons=(30, 60)).first() == ("u", 20, 30, 40)


def test_null_user_ids_aggregate_to_one_row_with_only_lifetime_value(purchases):
    (row,) = purchases({None: [0, 5, 100]}).user_metrics.collect()
    assert (row.frequency, row.monetary_90d, row.monetary_long) == (3, 0, 30)
    assert (row.eligible_repurchase_90d, row.repurchase_within_90d) == (1, 0)
    assert row.primary_state is None


def test_primary_state_uses_latest_non_null_state(market):
    marketplace = market(
        raw_orders=[order("1", 0), order("2", 5), order("3", 5), order("4", 9)],
        raw_customers=[
            customer(n, "u", s) for n, s in zip("1234", ("ZZ", "YY", "BB", None))
        ],
    )
    assert collect_by_key(marketplace.user_metrics, "user_id", "primary_state") == {
        "u": "BB"
    }


def test_rfm_scores_handle_boundaries_and_monetary_ties(spark):
    recencies = [1, 30, 31, 90, 91, 180, 181, 365, 366, None, 1, 1]
    last_order_dates = [
        days and date(2024, 6, 1) - timedelta(days) for days in recencies
    ]
    user_ids = [*"abcdefghijk", None]
    metrics_df = create_local_dataframe(
        spark,
        [
            (user_ids[n], day, n + 1, *[Decimal(5)] * 3)
            for n, day in enumerate(last_order_dates)
        ],
        "user_id string, last_order_date date, frequency bigint, "
        "monetary decimal(28,2), monetary_90d decimal(28,2), monetary_365d decimal(28,2)",
    )
    scores = collect_by_key(
        users.user_rfm(metrics_df), "user_id", "r_score", "f_score", "m_score"
    )
    r, f, m = zip(*map(scores.get, user_ids))
    assert r == (5, 5, 4, 4, 3, 3, 2, 2, 1, 1, 5, 5)
    assert f == (1, 2, 3, 4, 5, 5, 5, 5, 5, 5, 5, 5)
    assert m == (1, 1, 1, 2, 2, 2, 3, 3, 4, 4, 5, 5)
