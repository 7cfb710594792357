"""Test that streaming results match batch with out-of-order input, a restart and a batch replay."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from orderlens.operators.bad_reviews import BadReviewModel, build_training_set
from orderlens.plans import streams
from orderlens.plans.marketplace import Marketplace
from orderlens.sources.raw import RawTables
from orderlens.sources.scratch import materialize
from orderlens.streaming.monitor import read_feed
from orderlens.streaming.order_feed import BadReviewAlerts, OverdueOrders
from tests.support import (
    make_arrow_table,
    assert_same_table,
    collect_by_key,
    order,
    update,
    write_tables,
)


class FileStreamFeed:
    """A streaming file source for one table that receives one Parquet file per micro-batch."""

    def __init__(self, spark, base_dir: Path, table: str):
        self._spark = spark
        self._folder = base_dir
        self._table = table
        self._files = base_dir / f"{table}.parquet"
        self._files.mkdir(parents=True)

    def deliver(self, *batches: list[dict]):
        for rows in batches:
            file_index = len(list(self._files.iterdir()))
            pq.write_table(
                make_arrow_table(self._table, rows), self._folder / "arriving"
            )
            (self._folder / "arriving").rename(self._files / f"{file_index}.parquet")
        return read_feed(
            self._spark, str(self._folder), self._table, max_files_per_batch=1
        )


def run_with_crash_and_restart(spark, tmp_path, data_dir, table, monitor_factory):
    """Run two micro-batches, simulate a crash before the second commits, and restart with a third."""
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    random.Random(0).shuffle(rows)
    feed = FileStreamFeed(spark, tmp_path / "feed", table)
    state_dir = tmp_path / "monitor"
    monitor_factory(str(state_dir)).catch_up(feed.deliver(rows[0::3], rows[1::3]))
    commit_files = [
        *state_dir.glob("*checkpoint/commits/1"),
        *state_dir.glob("*checkpoint/commits/.1.crc"),
    ]
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()
    return monitor_factory(str(state_dir)).catch_up(feed.deliver(rows[2::3]))


def test_alerts_from_saved_model_are_independent_of_batching(
    spark, tmp_path, awkward_market
):
    market = Marketplace(spark, awkward_market)
    model_path = str(tmp_path / "once" / "model")
    model = BadReviewModel.fit(materialize(build_training_set(market.orders_obt)))
    model.save(spark, model_path)
    assert BadReviewModel.load(spark, model_path) == model

    def create_monitor(state_dir):
        return BadReviewAlerts(spark, state_dir, market.raw, model_path)

    actual = run_with_crash_and_restart(
        spark, tmp_path, awkward_market, "order_updates", create_monitor
    )
    expected = streams.stream_bad_review_alerts(
        spark, awkward_market, str(tmp_path / "once")
    )
    assert_same_table(actual, expected)


def test_overdue_orders_update_while_stream_is_running(spark, tmp_path):
    def make_shipped_order(order_id: str) -> dict:
        return order(
            order_id, order_status="shipped", order_delivered_customer_date=None
        )

    raw = RawTables.in_folder(
        spark, write_tables(tmp_path / "raw", raw_orders=[make_shipped_order("a")])
    )
    monitor = OverdueOrders(spark, str(tmp_path / "monitor"), raw.orders)
    feed = FileStreamFeed(spark, tmp_path / "feed", "order_updates")
    query = monitor.start(feed.deliver(), interval="100 milliseconds")

    def get_overdue_after(*updates: dict) -> dict:
        feed.deliver(list(updates))
        query.processAllAvailable()
        return collect_by_key(monitor.read(), "order_id", "delivery_status")

    due_hour = 10 * 24
    try:
        assert get_overdue_after(update(1, due_hour, make_shipped_order("b"))) == {}
        assert get_overdue_after(update(2, due_hour + 72, order("b"))) == {
            "a": "Late_Small"
        }
        stale_update = update(4, due_hour + 1, make_shipped_order("b"))
        assert get_overdue_after(
            update(3, due_hour + 73, order("c")), stale_update
        ) == {"a": "Late_Severe"}
    finally:
        query.stop()


def test_stream_processes_new_file_with_old_modification_time(spark, tmp_path):
    feed_dir = tmp_path / "order_updates.parquet"
    feed_dir.mkdir()
    for index, age_days in enumerate([0, 60]):
        file = feed_dir / f"{index}.parquet"
        pq.write_table(
            make_arrow_table("order_updates", [update(index, 0, order("o"))]), file
        )
        mtime = file.stat().st_mtime - age_days * 86400
        os.utime(file, (mtime, mtime))
        counts = streams.stream_daily_order_status(
            spark, str(tmp_path), str(tmp_path / "live")
        )
    assert [row.updates for row in counts.collect()] == [2]
