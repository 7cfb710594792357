"""Boundary and edge case tests for the category and seller analyses."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens.frames import create_local_dataframe
from orderlens.jobs.studies import category_study
from orderlens.operators import categories, sellers
from orderlens.plans.catalog import QUERIES
from tests.support import collect_by_key

USERS_SCHEMA = "user_id string, eligible_repurchase_90d int, repurchase_within_90d int"
SELLER_STATS_SCHEMA = (
    "seller_id string, seller_state string, order_volume bigint, price decimal(28,2), "
    "sla_breach_rate double"
)


def compute_seller_gaps(spark, *rows):
    typed_rows = [
        (seller_id, state, orders, Decimal(price), rate)
        for seller_id, state, orders, price, rate in rows
    ]
    return sellers.seller_peer_gap(
        create_local_dataframe(spark, typed_rows, SELLER_STATS_SCHEMA)
    )


def test_baseline_is_user_level_rate_and_small_samples_log_warning(
    spark, tmp_path, caplog
):
    users = create_local_dataframe(
        spark, [("back", 1, 1), ("gone", 1, 0), ("new", 0, None)], USERS_SCHEMA
    )
    user_categories = [("back", "a"), ("back", "b"), ("gone", "a"), ("new", "c")]
    bridge_df = create_local_dataframe(
        spark, user_categories, "user_id string, category string"
    )
    screen_df = category_study(users, bridge_df, str(tmp_path))
    actual = collect_by_key(
        screen_df, "category", "repurchase_rate_90d", "baseline_rate"
    )
    assert actual == {"a": (0.5, 0.5), "b": (1.0, 0.5)}
    assert "only 1 returning users" in caplog.text


def test_screen_requires_over_500_users_and_sample_check_at_least_30(spark):
    rates = create_local_dataframe(
        spark,
        [("at_limit", 500, 30, 0.06), ("b", 501, 5, 0.01), ("a", 501, 5, 0.01)],
        "category string, acquisition_users bigint, repurchased_users_90d bigint, "
        "repurchase_rate_90d double",
    )
    screen_df = categories.hook_category_screen(
        rates, create_local_dataframe(spark, [], USERS_SCHEMA), k=1
    )
    assert collect_by_key(screen_df, "category", "screen_rank", "is_candidate") == {
        "a": (1, True),
        "b": (2, False),
        "at_limit": (None, False),
    }
    assert categories.category_sample_check(rates).collect() == [("at_limit", 30, True)]
    assert (
        categories.category_sample_check(rates, 31).first().sample_sufficient is False
    )
    assert categories.category_sample_check(rates.limit(0)).collect() == [
        ("N/A", 0, False)
    ]


def test_state_benchmark_weights_sellers_equally(spark):
    gaps = compute_seller_gaps(
        spark,
        ("tiny", "AA", 1, 1, 1.0),
        ("big", "AA", 100, 1, 0.0),
        ("lost", None, 50, 1, 0.9),
    )
    assert collect_by_key(
        gaps, "seller_id", "state_avg_breach_rate", "performance_gap"
    ) == {
        "tiny": (0.5, 0.5),
        "big": (0.5, -0.5),
        "lost": (None, None),
    }


def test_segment_thresholds_are_exclusive(spark):
    segments = sellers.seller_segments(
        compute_seller_gaps(
            spark,
            ("thirty_orders", "AA", 30, 1, 0.0),
            ("at_median", "AA", 31, 1000, 0.9),
            ("slow_and_large", "AA", 31, 1001, 0.9),
            ("gap_at_limit", "BB", 31, 5, 0.8),
            ("punctual", "BB", 31, 6, 0.7),
            ("stateless", None, 31, 2000, 1.0),
        )
    )
    assert collect_by_key(segments, "seller_id", "segment") == {
        "at_median": "Bad",
        "slow_and_large": "Potential",
        "gap_at_limit": "Standard",
        "punctual": "Standard",
        "stateless": "Good",
    }
    assert sellers.profit_sensitivity(segments, [10], [15]).collect() == [
        (15, 10, "Margin 15%", "Recovery 10%", 1000, 15)
    ]
    matrix_rows = sellers.profit_matrix(sellers.profit_sensitivity(segments)).collect()
    assert len(matrix_rows) == 3 and matrix_rows[0] == (
        "Margin 10%",
        5,
        10,
        15,
        20,
        25,
        30,
    )


def test_finds_heavy_hitters_when_seller_count_exceeds_sketch_capacity(spark):
    seller_case_sql = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 900 = 1 THEN -2 WHEN id % 2400 = 2 THEN -3"
    audit_df = spark.range(360_000).select(
        F.expr(f"string({seller_case_sql} ELSE id END) AS seller_id"),
        F.lit(1).alias("is_sla_breach"),
    )
    actual = collect_by_key(
        sellers.approx_heavy_breachers(audit_df), "seller_id", "approx_breaches"
    )
    assert actual == pytest.approx({"-1": 120_000, "-2": 400}, abs=180)


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("approx_distinct_buyers", 1),
        ("approx_heavy_breachers", 0),
        ("approx_value_tiles", 0),
        ("bad_review_features", 0),
        ("breach_concentration", 1),
        ("delay_risk_monotone_fit", 0),
        ("delay_score_correlation", 1),
        ("dq_gate", 24),
        ("dq_orphans", 7),
        ("dq_source_reconciliation", 4),
        ("dq_unique_keys", 6),
        ("dq_value_audit", 11),
        ("in_transit_severe_delay_forecast", 0),
        ("materialize_models", 6),
        ("numeric_profile", 20),
        ("orders_upsert", 0),
        ("profit_sensitivity", 18),
        ("repurchase_logit", 6),
        ("seller_delay_effects", 0),
        ("stream_csv_ingest", 0),
        ("stream_overdue_orders", 0),
        ("user_value_clusters", 0),
        ("write_clustered", 0),
    ],
)
def test_reports_return_expected_row_counts_on_empty_input(
    spark, empty_market, name, rows
):
    assert len(QUERIES[name](spark, empty_market).collect()) == rows
