"""Every data quality check must pass on valid models and detect the corruption it targets."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens.frames import create_local_dataframe
from orderlens.jobs.models import analytics_namespace, materialize_models
from orderlens.jobs.quality import UnparseableValuesError
from orderlens.jobs.warehouse import check_models
from orderlens.operators.quality import checks, model_reports, raw_audits
from orderlens.plans import quality
from orderlens.sources.raw import RawTables
from orderlens.sources.tables import Namespace
from tests.support import customer, collect_by_key, order, payment, write_tables

# Orders 1 and 2 are simultaneous orders of one user, 3 is a later one, 4 is another user's.
PURCHASES = [("1", "ann", 0), ("2", "ann", 0), ("3", "ann", 50), ("4", "bo", 200)]


@pytest.fixture(scope="module")
def sound(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("sound")
    order_ids = [order_id for order_id, _, _ in PURCHASES]
    data_dir = write_tables(
        base_dir / "raw",
        raw_orders=[order(order_id, day) for order_id, _, day in PURCHASES],
        raw_customers=[customer(order_id, user) for order_id, user, _ in PURCHASES],
        raw_order_items=[
            {"order_id": n, "order_item_id": "1", "price": "10"} for n in order_ids
        ],
        raw_order_payments=[payment(n, "10") for n in order_ids],
        raw_order_reviews=[{"order_id": n, "review_score": "5"} for n in order_ids],
    )
    raw = RawTables.in_folder(spark, data_dir)
    return raw, materialize_models(raw, analytics_namespace(spark, str(base_dir)))


def make_row_updater(condition: str, **assignments: str):
    def update_rows(df):
        return df.withColumns(
            {c: F.expr(f"if({condition}, {v}, {c})") for c, v in assignments.items()}
        )

    return update_rows


def make_row_duplicator(condition: str):
    return lambda df: df.union(df.filter(condition))


def get_non_passing_checks(*reports) -> set[str]:
    statuses = collect_by_key(model_reports.dq_gate(reports), "check_name", "status")
    return {name for name, status in statuses.items() if status != "pass"}


def test_valid_models_pass_all_checks(spark, sound, tmp_path):
    gate_result = check_models(spark, *sound, str(tmp_path))
    assert gate_result.passed and not gate_result.warnings
    assert gate_result.checks.count() == 24


def test_quality_gate_runs_all_checks_and_separates_warnings_from_failures(
    spark, sound, tmp_path
):
    raw, models = sound
    corrupted_models = models._replace(
        orders_obt=make_row_updater("order_id = '3'", delay_days="NULL")(
            models.orders_obt
        ),
        items_atomic=make_row_duplicator("order_id = '1'")(models.items_atomic),
        user_metrics=models.user_metrics.filter("user_id = 'ann'"),
    )
    gate_result = check_models(spark, raw, corrupted_models, str(tmp_path))
    assert not gate_result.passed
    assert gate_result.failures == ("duplicate_item_keys", "metrics_rows")
    assert gate_result.warnings == ("null_delays",)


THIRD_ORDER_FILTER = "order_id = '3'"


@pytest.mark.parametrize(
    ("damage", "fired"),
    [
        (
            make_row_duplicator(THIRD_ORDER_FILTER),
            {"duplicate_orders", "obt_rows", "obt_gmv"},
        ),
        (make_row_updater(THIRD_ORDER_FILTER, gmv="gmv + 0.01"), set()),
        (make_row_updater(THIRD_ORDER_FILTER, gmv="gmv + 0.02"), {"obt_gmv"}),
        (make_row_updater(THIRD_ORDER_FILTER, user_id="NULL"), {"null_users"}),
        (make_row_updater(THIRD_ORDER_FILTER, has_review="2"), {"invalid_has_review"}),
        (
            make_row_updater(THIRD_ORDER_FILTER, has_review="NULL"),
            {"invalid_has_review"},
        ),
        (
            make_row_updater(THIRD_ORDER_FILTER, review_score="6"),
            {"invalid_review_score_domain"},
        ),
        (make_row_updater(THIRD_ORDER_FILTER, has_review="0"), {"has_review_mismatch"}),
        (
            make_row_updater(THIRD_ORDER_FILTER, review_score="NULL"),
            {"has_review_mismatch"},
        ),
        (
            make_row_updater(THIRD_ORDER_FILTER, delay_days="1"),
            {"ontime_but_positive_delay"},
        ),
        (
            make_row_updater(THIRD_ORDER_FILTER, delivery_status="'Late_Small'"),
            {"late_but_non_positive_delay"},
        ),
    ],
)
def test_detects_corrupted_order_model(sound, damage, fired):
    raw, models = sound
    report_df = model_reports.dq_obt_report(
        damage(models.orders_obt), raw.orders, raw.payments
    )
    assert get_non_passing_checks(report_df) == fired


ANN_FILTER = "user_id = 'ann'"
FIFTY_DAYS_LATER = "first_purchase_ts + INTERVAL 50 DAYS"
TIE_BREAK_CHECK = "first_order_tie_break_mismatch"


@pytest.mark.parametrize(
    ("damage", "fired"),
    [
        (
            make_row_duplicator(ANN_FILTER),
            {"first_order_duplicate_users", "first_order_rows"},
        ),
        (
            make_row_updater(ANN_FILTER, first_purchase_ts="NULL"),
            {"first_order_null_required"},
        ),
        (make_row_updater(ANN_FILTER, first_order_id="'2'"), {TIE_BREAK_CHECK}),
        (
            make_row_updater(ANN_FILTER, first_order_id="'9'"),
            {"first_order_missing_in_obt", TIE_BREAK_CHECK},
        ),
        (
            make_row_updater(ANN_FILTER, first_order_id="'4'"),
            {"first_order_fk_mismatch", TIE_BREAK_CHECK},
        ),
        (
            make_row_updater(
                ANN_FILTER, first_order_id="'3'", first_purchase_ts=FIFTY_DAYS_LATER
            ),
            {"first_order_not_min_purchase_ts", TIE_BREAK_CHECK},
        ),
        (
            lambda df: df.filter(ANN_FILTER),
            {
                "first_order_rows",
                "first_order_users",
                "first_order_categories_orphan_users",
            },
        ),
    ],
)
def test_detects_corrupted_first_orders(sound, damage, fired):
    _, models = sound
    report_df = model_reports.dq_first_order_report(
        models.orders_obt,
        damage(models.user_first_order),
        models.first_order_categories,
    )
    assert get_non_passing_checks(report_df) == fired


@pytest.mark.parametrize(
    ("damage", "fired"),
    [
        (make_row_duplicator(ANN_FILTER), {"first_order_categories_duplicate_pairs"}),
        (
            make_row_updater(ANN_FILTER, category="NULL"),
            {"first_order_categories_null_required"},
        ),
        (
            make_row_updater(ANN_FILTER, user_id="'nobody'"),
            {
                "first_order_categories_orphan_users",
                "users_missing_first_order_categories",
            },
        ),
    ],
)
def test_detects_corrupted_bridge_table(sound, damage, fired):
    _, models = sound
    report_df = model_reports.dq_first_order_report(
        models.orders_obt,
        models.user_first_order,
        damage(models.first_order_categories),
    )
    assert get_non_passing_checks(report_df) == fired


@pytest.mark.parametrize(
    ("damage", "counters"),
    [
        (make_row_updater(ANN_FILTER, monetary_90d="99"), (1, 0, 0)),
        (make_row_updater(ANN_FILTER, repurchase_within_90d="NULL"), (0, 1, 0)),
        (make_row_updater(ANN_FILTER, eligible_repurchase_90d="0"), (0, 1, 0)),
        (make_row_updater(ANN_FILTER, frequency="1"), (0, 0, 1)),
    ],
)
def test_detects_corrupted_user_model(sound, damage, counters):
    _, models = sound
    report_df = model_reports.dq_user_metrics_report(
        damage(models.user_metrics), models.orders_obt
    )
    assert report_df.first()[-3:] == counters


def test_tolerances_are_configurable(spark):
    report_df = create_local_dataframe(
        spark, [(3, 3)], "null_users bigint, duplicate_orders bigint"
    )
    gate_df = model_reports.dq_gate(
        [report_df], {"null_users": 3, "duplicate_orders": Decimal(2)}
    )
    assert collect_by_key(gate_df, "check_name", "status") == {
        "null_users": "pass",
        "duplicate_orders": "fail",
    }


def test_uniqueness_check_counts_nulls_only_in_composite_keys(spark):
    rows = [("u", None), ("u", None), ("u", "a")]
    df = create_local_dataframe(spark, rows, "user string, category string")
    assert checks.dq_unique(df, ["user", "category"]).first() == (1,)
    assert checks.dq_unique(df, ["category"]).first() == (0,)


def test_rows_differing_only_in_null_position_conflict(spark):
    df = create_local_dataframe(
        spark, [("k", None, "x"), ("k", "x", None)], "k string, a string, b string"
    )
    assert raw_audits.audit_key_uniqueness(df, ["k"]).first().conflicting_keys == 1


def test_strict_mode_raises_after_quarantining(spark, tmp_path):
    clean_dir = write_tables(
        tmp_path / "clean", raw_order_payments=[payment("o", " 5 ")]
    )
    assert quality.dq_unreadable_values(spark, clean_dir, strict=True).isEmpty()
    dirty_dir = write_tables(
        tmp_path / "dirty", raw_order_payments=[payment("o", "12,50")]
    )
    with pytest.raises(UnparseableValuesError, match="1 unreadable"):
        quality.dq_unreadable_values(spark, dirty_dir, str(tmp_path), strict=True)
    quarantined_df = Namespace.named(spark, str(tmp_path), "quality").read(
        "unreadable_values"
    )
    assert quarantined_df.collect() == [
        ("raw_order_payments", "payment_value", "o", "12,50")
    ]
