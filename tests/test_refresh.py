"""Incremental refreshes match a full rebuild despite failures, replays and out-of-order batches."""

import pyarrow.parquet as pq
import pytest

from orderlens.frames import create_local_dataframe
from orderlens.jobs import refresh, releases
from orderlens.jobs.models import Models
from orderlens.operators.quality.checks import diff_by_key
from orderlens.plans import refresh as plans
from orderlens.sources.raw import EXPORT_COLUMNS, RawTables
from orderlens.streaming.monitor import read_feed
from tests.support import (
    assert_same_table,
    run_named_sql,
    customer,
    collect_by_key,
    order,
    update,
    write_tables,
)


def stop(*_):
    raise InterruptedError


def test_handles_out_of_order_replayed_and_interrupted_batches(
    spark, awkward_market, tmp_path, monkeypatch
):
    raw = RawTables.in_folder(spark, awkward_market)
    newer_df = raw.updates.filter("update_id > 500")
    older_df = raw.updates.filter("update_id <= 500")

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "refresh_order_model", stop)
        refresh.LiveWarehouse(raw, str(tmp_path)).apply(newer_df)

    restarted = refresh.LiveWarehouse(raw, str(tmp_path))
    for batch_df in (newer_df, older_df, older_df):
        restarted.apply(batch_df)
    for table, name in (
        (restarted.orders, "orders_upsert"),
        (restarted.orders_obt, "obt_incremental_refresh"),
        (restarted.user_metrics, "user_metrics_incremental_refresh"),
    ):
        assert_same_table(table.read(), run_named_sql(name, awkward_market))


def test_stale_model_catches_up_on_next_batch_after_interruption(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path,
        raw_orders=[
            order("moved", customer_id="ann"),
            order("canceled", customer_id="di"),
        ],
        raw_customers=[customer(name, name) for name in ("ann", "bo", "cy", "di")],
        order_updates=[
            update(1, 1, order("canceled", order_status="canceled")),
            update(2, 1, order("moved", customer_id="bo")),
            update(3, 2, order("moved", customer_id="cy")),
        ],
    )
    raw = RawTables.in_folder(spark, data_dir)
    warehouse_dir = str(tmp_path / "live")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "refresh_user_model", stop)
        refresh.LiveWarehouse(raw, warehouse_dir).apply(
            raw.updates.filter("update_id < 3")
        )

    restarted = refresh.LiveWarehouse(raw, warehouse_dir)
    remaining_updates_df = read_feed(spark, data_dir, "order_updates").filter(
        "update_id = 3"
    )
    restarted.follow(remaining_updates_df).awaitTermination()
    assert collect_by_key(restarted.user_metrics.read(), "user_id", "frequency") == {
        "cy": 1
    }


def test_compaction_retains_changes_needed_by_repeatedly_failing_model(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path,
        raw_orders=[order("moved", customer_id="ann")],
        raw_customers=[customer(name, name) for name in ("ann", "bo")],
        order_updates=[update(1, 1, order("moved", customer_id="bo"))],
    )
    raw = RawTables.in_folder(spark, data_dir)
    warehouse = refresh.LiveWarehouse(raw, str(tmp_path / "live"))
    warehouse.orders_obt.compact_after = 1
    for _ in range(2):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(refresh, "refresh_user_model", stop)
            warehouse.apply(raw.updates)

    warehouse.apply(raw.updates)
    assert collect_by_key(warehouse.user_metrics.read(), "user_id", "frequency") == {
        "bo": 1
    }


@pytest.mark.parametrize(
    ("exported_day", "corrected_day", "flags"), [(50, 95, (1, 1)), (95, 50, (0, None))]
)
def test_unchanged_users_are_refreshed_when_observation_end_changes(
    spark, tmp_path, exported_day, corrected_day, flags
):
    data_dir = write_tables(
        tmp_path,
        raw_orders=[order("1", 0), order("2", 10), order("3", exported_day)],
        raw_customers=[
            customer(c, u) for c, u in zip("1234", ("ann", "ann", "bo", "cy"))
        ],
        order_updates=[update(1, 0, order("3", corrected_day, customer_id="4"))],
    )
    metrics_df = plans.user_metrics_incremental_refresh(spark, data_dir)
    flags_by_user = collect_by_key(
        metrics_df, "user_id", "eligible_repurchase_90d", "repurchase_within_90d"
    )
    assert flags_by_user == {"ann": flags, "cy": (0, None)}


def test_refresh_writes_only_changed_orders(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        raw_orders=[order(str(n)) for n in range(50)],
        order_updates=[
            update(1, 0, order("0", order_status="canceled")),
            update(2, 0, order("new")),
        ],
    )
    for _ in range(2):
        obt_df = plans.obt_incremental_refresh(spark, data_dir, data_dir)
        assert_same_table(obt_df, run_named_sql("obt_incremental_refresh", data_dir))
    assert spark.read.parquet(f"{data_dir}/orders_obt/changes-1").count() == 2


def test_all_models_are_released_atomically_after_interruption(
    spark, awkward_market, tmp_path, monkeypatch
):
    def assert_models_match_sql(data_dir: str) -> None:
        for name, model_df in zip(Models._fields, warehouse.models()):
            assert_same_table(model_df, run_named_sql(name, data_dir))
        assert_same_table(warehouse.gate(), run_named_sql("dq_gate", data_dir))

    raw = RawTables.in_folder(spark, awkward_market)
    warehouse_dir = str(tmp_path / "live")
    warehouse = releases.ReleasedWarehouse(raw, warehouse_dir, buckets=3)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(releases, "check_models", stop)
        warehouse.apply(raw.updates.filter("update_id > 500"))
    assert_models_match_sql(awkward_market)

    report_df = plans.warehouse_incremental_refresh(
        spark, awkward_market, warehouse_dir, batches=2
    )
    assert sorted(
        marker.parent.name for marker in tmp_path.glob("live/**/_RELEASED")
    ) == ["0", "3"]
    tables = {
        t: pq.read_table(f"{awkward_market}/{t}.parquet").to_pylist()
        for t in EXPORT_COLUMNS
    }
    tables["raw_orders"] = run_named_sql("orders_upsert", awkward_market).to_pylist()
    updated_dir = write_tables(tmp_path / "updated", **tables)
    assert_models_match_sql(updated_dir)
    old, new = (
        {
            row["user_id"]: row
            for row in run_named_sql("user_first_order", data_dir).to_pylist()
        }
        for data_dir in (awkward_market, updated_dir)
    )
    num_changed = sum(old[user] != new[user] for user in old.keys() & new.keys())
    expected_counts = (
        len(new.keys() - old.keys()),
        len(old.keys() - new.keys()),
        num_changed,
        len(new),
    )
    assert ("user_first_order", *expected_counts, None) in report_df.collect()


def test_diff_by_key_detects_duplicates_and_nulls_but_ignores_float_noise(spark):
    before = [
        ("same", 1.0),
        (None, None),
        ("twice", 1.0),
        ("gone", 1.0),
        ("moved", 1.0),
    ]
    after = [
        ("same", 1 + 1e-12),
        (None, None),
        ("twice", 1.0),
        ("new", 1.0),
        ("moved", None),
    ]
    after.append(("twice", 1.0))
    tables = (
        create_local_dataframe(spark, rows, "k string, v double")
        for rows in (before, after)
    )
    assert diff_by_key(*tables, ["k"]).collect() == [(1, 1, 2)]
