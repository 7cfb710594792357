"""Small incremental batches and lookups in stored models scan only a fraction of each table."""

import json
import re
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from orderlens.frames import create_local_dataframe
from orderlens.jobs.models import LAYOUTS, analytics_namespace, look_up
from orderlens.jobs.refresh import LiveWarehouse
from orderlens.plans.marketplace import Marketplace
from orderlens.sources.buckets import LookupTable
from orderlens.sources.raw import RawTables
from orderlens.sources.tables import write_clustered
from orderlens.streaming.running_models import (
    FulfillmentCliff,
    SellerBreaches,
    UserRepurchase,
)
from tests.support import customer, order, payment, update, write_tables
from tests.test_plan_shapes import explain_plan
from tests.test_streaming import FileStreamFeed

NUM_ROWS = 10_000


@pytest.fixture(scope="module")
def even_market(tmp_path_factory) -> str:
    """Write a marketplace dataset with one customer, item, payment and review per order."""
    keys = [f"{n:05}" for n in range(NUM_ROWS)]
    return write_tables(
        tmp_path_factory.mktemp("even"),
        raw_orders=[order(key, int(key) % 40) for key in keys],
        raw_customers=[customer(key, key) for key in keys],
        raw_order_items=[
            {"order_id": key, "seller_id": key, "price": "1"} for key in keys
        ],
        raw_order_payments=[payment(key, "1") for key in keys],
        raw_order_reviews=[{"order_id": key, "review_score": "4"} for key in keys],
        order_updates=[update(1, 0, order(keys[0], 5, customer_id=keys[1]))],
    )


@contextmanager
def rows_read_by_stage(
    spark, folder: Path, metrics="Input Metrics", count="Records Read"
):
    """Log Spark events to ``folder`` and yield per-stage input row counts, populated on exit."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    rows_by_stage = Counter()
    conf = context.getConf().set("spark.eventLog.rolling.enabled", "false")
    folder.mkdir()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf.set("spark.eventLog.compress", "false"),
        context.hadoopConfiguration(),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield rows_by_stage
    finally:
        context.listenerBus().waitUntilEmpty(120_000)
        context.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "events").read_text().splitlines()):
        if "Task Metrics" in event:
            rows_by_stage[event["Stage ID"]] += event["Task Metrics"][metrics][count]


def rows_shuffled_by_stage(spark, folder: Path):
    """Count shuffle records written per stage, using ``rows_read_by_stage``."""
    return rows_read_by_stage(
        spark, folder, "Shuffle Write Metrics", "Shuffle Records Written"
    )


def test_refresh_reads_under_a_tenth_of_each_table(spark, even_market, tmp_path):
    raw = RawTables.in_folder(spark, even_market)
    warehouse = LiveWarehouse(raw, str(tmp_path / "live"))
    with rows_read_by_stage(spark, tmp_path / "log") as rows_read:
        warehouse.apply(raw.updates)
    assert (
        0 < max(rows_read.values()) < NUM_ROWS / 10 and rows_read.total() < NUM_ROWS / 2
    )
    assert warehouse.user_metrics.read().count() == NUM_ROWS - 1


@pytest.mark.parametrize(
    ("table", "monitor", "fixed"),
    [
        ("raw_order_reviews", FulfillmentCliff, "raw_orders"),
        ("raw_order_items", SellerBreaches, "raw_orders"),
        ("raw_orders", UserRepurchase, "raw_customers"),
    ],
)
def test_restarted_stream_reads_under_a_tenth_of_each_table(
    spark, even_market, tmp_path, table, monitor, fixed
):
    def run_stream(rows: list[dict]) -> None:
        static_df = RawTables.in_folder(spark, even_market)[fixed]
        monitor(spark, str(tmp_path / "live"), static_df).start(
            feed.deliver(rows)
        ).awaitTermination()

    feed = FileStreamFeed(spark, tmp_path / "feed", table)
    source_rows = pq.read_table(f"{even_market}/{table}.parquet").to_pylist()
    run_stream(source_rows[2:])
    with rows_read_by_stage(spark, tmp_path / "log") as rows_read:
        run_stream(source_rows[:2])
    assert (
        0 < max(rows_read.values()) < NUM_ROWS / 10 and rows_read.total() < NUM_ROWS / 4
    )


def test_lookup_table_is_rebuilt_when_source_files_change(spark, tmp_path):
    lookup_keys = create_local_dataframe(spark, [["c"]], "customer_id string")
    for user in ("ann", "someone else"):
        data_dir = write_tables(
            tmp_path / "raw data", raw_customers=[customer("c", user)]
        )
        customers = RawTables.in_folder(spark, data_dir).customers
        lookup_table = LookupTable(customers, str(tmp_path / "copy"), "customer_id")
        assert [
            row.customer_unique_id for row in lookup_table.near(lookup_keys).collect()
        ] == [user]


def test_order_model_lookups_use_partition_pruning_and_data_skipping(
    spark, even_market, tmp_path
):
    analytics = analytics_namespace(spark, str(tmp_path))
    obt = Marketplace(spark, even_market).orders_obt
    write_clustered(obt, analytics.path("orders_obt"), *LAYOUTS["orders_obt"])
    stored_df = analytics.read("orders_obt")
    assert stored_df.dtypes == obt.dtypes
    for column, value in (
        ("purchase_month", "2023-02"),
        ("purchase_ts", "2023-02-01 12:00:00"),
    ):
        assert re.search(
            "PartitionFilters.*2023-02", explain_plan(look_up(stored_df, column, value))
        )
    with rows_read_by_stage(spark, tmp_path / "log") as rows_read:
        assert [
            row.order_id for row in look_up(stored_df, "user_id", "00777").collect()
        ] == ["00777"]
    assert rows_read.total() <= NUM_ROWS / 5
