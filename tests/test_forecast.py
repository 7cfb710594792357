"""Test the in-transit forecast for data leakage and out-of-time accuracy."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.frames import create_local_dataframe
from orderlens.operators import forecast
from orderlens.plans import delivery
from orderlens.sources.scratch import materialize
from tests.support import assert_same_table, collect_by_key, order, update, write_tables

START_DATE = datetime(2023, 1, 1)
CUTOFF_DATE = START_DATE + timedelta(200)


@pytest.fixture(scope="module")
def journeys(spark):
    """Simulate orders, including slow sellers, distant states and a few that never arrive."""
    num_orders, rng = 20_000, np.random.default_rng(2)
    seller = rng.integers(0, 40, num_orders)
    state = rng.integers(0, 5, num_orders)
    purchase_day = rng.uniform(0, 210, num_orders)
    ship_day = purchase_day + rng.lognormal(0.5 + 1.5 * (seller < 8), 0.4)
    delivery_day = ship_day + rng.lognormal(1.5 + 0.25 * state, 0.4)

    def to_ts(days: float) -> datetime:
        return START_DATE + timedelta(seconds=int(days * 86400))

    rows = [
        (
            str(n),
            str(seller[n]),
            "AA",
            str(state[n]),
            to_ts(purchase_day[n]),
            to_ts(ship_day[n]),
        )
        + (
            to_ts(delivery_day[n]) if n % 100 else None,
            to_ts(purchase_day[n] + 14),
            None,
        )
        for n in range(num_orders)
    ]
    schema = (
        "order_id string, seller_id string, seller_state string, customer_state string, "
        "purchase_ts timestamp_ntz, carrier_ts timestamp_ntz, delivered_ts timestamp_ntz, "
        "estimated_ts timestamp_ntz, shipped_by timestamp_ntz"
    )
    return materialize(create_local_dataframe(spark, rows, schema))


def test_backtest_auc_and_calibration_on_simulated_orders(journeys):
    stage_metrics = forecast.forecast_backtest(
        journeys, CUTOFF_DATE, CUTOFF_DATE + timedelta(60)
    ).collect()
    assert {row.stage for row in stage_metrics} == {
        forecast.WITH_SELLER,
        forecast.WITH_CARRIER,
    }
    for row in stage_metrics:
        assert row.auc > 0.8
        assert row.mean_probability == pytest.approx(row.severe_rate, abs=0.05)
        assert row.brier_score < 0.75 * row.severe_rate * (1 - row.severe_rate)


def test_backtest_auc_and_brier_score_on_sample_marketplace(spark, large_market):
    stage_metrics = delivery.in_transit_forecast_backtest(spark, large_market).collect()
    assert len(stage_metrics) == 2
    for row in stage_metrics:
        assert row.auc > 0.7
        assert row.brier_score < row.severe_rate * (1 - row.severe_rate)


def test_forecast_ignores_data_after_cutoff(journeys):
    cutoff = F.lit(str(CUTOFF_DATE)).cast("timestamp_ntz")
    masked_cols = {
        c: F.when(F.col(c) <= cutoff, F.col(c)) for c in ("carrier_ts", "delivered_ts")
    }
    snapshot_df = journeys.filter(F.col("purchase_ts") <= cutoff).withColumns(
        masked_cols
    )
    assert_same_table(
        forecast.severe_delay_forecast(journeys, CUTOFF_DATE),
        forecast.severe_delay_forecast(snapshot_df, CUTOFF_DATE),
    )


def test_training_includes_orders_with_long_lead_times(journeys):
    long_lead_df = journeys.withColumn(
        "estimated_ts", F.expr("purchase_ts + INTERVAL 200 DAYS")
    )
    delivered_df = long_lead_df.filter("delivered_ts < purchase_ts + INTERVAL 15 DAYS")
    open_df = long_lead_df.filter("order_id = '0'").withColumn(
        "estimated_ts", F.lit(None)
    )
    (row,) = forecast.severe_delay_forecast(
        delivered_df.union(open_df), CUTOFF_DATE + timedelta(400)
    ).collect()
    # Without training rows, the probability would be 0.5.
    assert row.basis == "overall_rate" and row.severe_delay_probability < 0.001


def test_basis_identifies_probability_source(journeys):
    nullable_estimate = F.when(~F.col("order_id").endswith("7"), F.col("estimated_ts"))
    actual = forecast.severe_delay_forecast(
        journeys.withColumn("estimated_ts", nullable_estimate), CUTOFF_DATE
    )
    basis_df = actual.selectExpr(
        "basis", "days_left > 0", "severe_delay_probability = 1"
    ).distinct()
    assert sorted(basis_df.collect()) == [
        ("model", True, False),
        ("no_estimate", None, False),
        ("past_deadline", False, True),
    ]


def test_stage_is_inferred_from_status_and_backtest_excludes_fallbacks(spark, tmp_path):
    null_dates = {
        "order_delivered_carrier_date": None,
        "order_delivered_customer_date": None,
    }
    orders = [
        order(status, order_status=status, **null_dates)
        for status in ("approved", "shipped")
    ]
    cold_start_dir = write_tables(tmp_path / "young", raw_orders=orders)
    actual = delivery.in_transit_severe_delay_forecast(spark, cold_start_dir)
    assert collect_by_key(actual, "order_id", "stage", "basis") == {
        "approved": (forecast.WITH_SELLER, "overall_rate"),
        "shipped": (forecast.WITH_CARRIER, "overall_rate"),
    }
    updates = [update(1, 20 * 24, order("new", 19))]
    updated_dir = write_tables(tmp_path, raw_orders=orders, order_updates=updates)
    assert delivery.in_transit_forecast_backtest(
        spark, updated_dir, days_back=15
    ).isEmpty()
