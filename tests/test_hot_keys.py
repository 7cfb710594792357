"""A skewed join key that holds a third of a table's rows is never processed in a single task."""

import random
import re
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from orderlens.jobs import refresh
from orderlens.operators import forecast
from orderlens.plans.catalog import QUERIES
from orderlens.sources.raw import RawTables
from orderlens.sources.scratch import materialize
from tests.support import (
    assert_same_table,
    run_named_sql,
    customer,
    order,
    format_timestamp,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

NUM_ORDERS = 3000

# Scale down the size thresholds so the small test dataset is scanned and split like a large one.
SCALED_DOWN_CONF = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.files.openCostInBytes": "0",
    "spark.sql.files.minPartitionNum": "4",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
}


@pytest.fixture(scope="module")
def hot_market(tmp_path_factory) -> str:
    """Write data where one customer, order, product and seller state each get a third of the rows."""
    rng = random.Random(0)

    def sample_skewed_key() -> str:
        return "0" if rng.random() < 1 / 3 else str(rng.randrange(NUM_ORDERS))

    def make_order_item() -> dict:
        return {
            "order_id": sample_skewed_key(),
            "product_id": sample_skewed_key(),
            "seller_id": str(rng.randrange(NUM_ORDERS)),
            "shipping_limit_date": format_timestamp(rng.randrange(400)),
            "price": str(rng.randrange(1000)),
        }

    data_dir = tmp_path_factory.mktemp("hot")
    write_tables(
        data_dir,
        raw_orders=[
            order(str(n), n % 400, customer_id=sample_skewed_key())
            for n in range(NUM_ORDERS)
        ],
        raw_customers=[customer(str(n), str(n // 2)) for n in range(NUM_ORDERS)],
        raw_order_items=[make_order_item() for _ in range(8 * NUM_ORDERS)],
        raw_sellers=[
            {"seller_id": str(n), "seller_state": sample_skewed_key()}
            for n in range(NUM_ORDERS)
        ],
        raw_products=[
            {"product_id": str(n), "product_category_name": str(n % 40)}
            for n in range(NUM_ORDERS)
        ],
        category_translation=[
            {
                "product_category_name": str(n),
                "product_category_name_english": f"kind {n}",
            }
            for n in range(40)
        ],
    )
    for file in data_dir.iterdir():
        pq.write_table(pq.read_table(file), file, row_group_size=500)
    return str(data_dir)


def find_skew_join_keys(plan_text: str) -> set[str]:
    return set(re.findall(r"Join\(skew=true\) \[(\w+)#", plan_text))


@pytest.mark.parametrize(
    ("name", "hot_keys"),
    [
        ("delivered_orders", {"customer_id"}),
        ("seller_stats", {"order_id"}),
        ("seller_peer_gap", {"seller_state"}),
        ("seller_breach_trend", {"order_id"}),
        ("category_experience", {"order_id", "product_id"}),
        ("category_repurchase_rates", {"customer_id", "order_id", "product_id"}),
        ("next_category_transitions", {"customer_id", "order_id", "product_id"}),
        ("product_repurchase_rates", {"order_id"}),
    ],
)
def test_skewed_joins_are_split_without_losing_rows(
    spark, configure, capsys, hot_market, name, hot_keys
):
    configure(SCALED_DOWN_CONF)
    result_df = QUERIES[name](spark, hot_market)
    assert_same_table(result_df, run_named_sql(name, hot_market))
    result_df.explain()
    assert hot_keys <= find_skew_join_keys(capsys.readouterr().out)


def test_refresh_uses_skew_join_for_hot_customer(
    spark, configure, capsys, monkeypatch, hot_market
):
    def explain_and_materialize(df):
        df.toArrow()
        df.explain()
        return materialize(df)

    configure(SCALED_DOWN_CONF)
    monkeypatch.setattr(refresh, "materialize", explain_and_materialize)
    raw = RawTables.in_folder(spark, hot_market)
    assert (
        refresh.OrderChanges.derive(raw.orders, raw.customers).rows.count()
        == NUM_ORDERS
    )
    assert "customer_id" in find_skew_join_keys(capsys.readouterr().out)


@pytest.fixture(scope="module")
def hot_seller_market(hot_market, tmp_path_factory) -> str:
    """Copy `hot_market`, assigning all items of every third order to a single seller."""
    data_dir = tmp_path_factory.mktemp("hot_seller")
    for file in Path(hot_market).iterdir():
        table = pq.read_table(file)
        if file.stem == "raw_order_items":
            rows = table.to_pylist()
            for row in rows:
                row["seller_id"] = (
                    "0" if int(row["order_id"]) % 3 == 0 else row["seller_id"]
                )
            table = table.from_pylist(rows, table.schema)
        pq.write_table(table, data_dir / file.name, row_group_size=500)
    return str(data_dir)


def test_routes_and_forecast_preserve_all_orders_with_hot_seller(
    spark, configure, hot_seller_market
):
    configure(SCALED_DOWN_CONF)
    routes_df = QUERIES["route_fulfillment"](spark, hot_seller_market)
    assert_same_table(routes_df, run_named_sql("route_fulfillment", hot_seller_market))
    raw = RawTables.in_folder(spark, hot_seller_market)
    tables = raw.orders, raw.customers, raw.items, raw.sellers
    timelines_df = forecast.build_order_timelines(*tables, now=datetime.max)
    assert timelines_df.toArrow().num_rows == NUM_ORDERS
    assert "seller_id" in find_skew_join_keys(
        timelines_df._jdf.queryExecution().executedPlan().toString()
    )
