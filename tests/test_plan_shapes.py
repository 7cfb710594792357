"""Test the physical plan properties that determine whether a query scales to large datasets."""

import contextlib
import io
import re

import pytest

from orderlens.operators.changes import split_by_time
from orderlens.plans.catalog import QUERIES
from orderlens.plans.marketplace import Marketplace

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def explain_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def count_operators(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def scanned_columns(plan: str) -> list[list[str]]:
    return sorted(
        re.findall(r"(\w+):", fields)
        for fields in re.findall(r"ReadSchema: (.*)", plan)
    )


def test_fulfillment_cliff_scans_two_tables_with_column_pruning(spark, typical_market):
    plan = explain_plan(QUERIES["fulfillment_cliff"](spark, typical_market))
    timestamp_columns = [
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ]
    order_columns, review_columns = scanned_columns(plan)
    assert order_columns == ["order_id", "order_status", *timestamp_columns]
    assert review_columns == ["order_id", "review_score"]
    assert "EqualTo(order_status,delivered)" in plan


def test_order_model_reuses_partitioning_across_aggregate_joins(spark, typical_market):
    plan = explain_plan(Marketplace(spark, typical_market).orders_obt)
    # Shuffles: orders (twice), customers, items (twice, for distinct sellers), payments and reviews.
    assert count_operators(plan, "Exchange") == 7
    assert count_operators(plan, "Scan") == 5


def test_backlog_time_range_filters_are_pushed_down(spark, typical_market):
    updates_df = Marketplace(spark, typical_market).raw.updates
    batches = split_by_time(updates_df, 3)
    assert sum(batch_df.count() for batch_df in batches) == updates_df.count()
    assert re.search(
        r"PushedFilters.*GreaterThanOrEqual\(changed_at", explain_plan(batches[1])
    )


@pytest.mark.parametrize(
    "name",
    [
        "approx_distinct_buyers",
        "bad_review_roc_curve",
        "cohort_retention",
        "dq_first_order_report",
        "dq_obt_report",
        "hook_confounding_study",
        "ltv_windows",
        "next_category_transitions",
        "open_order_backlog",
        "profit_sensitivity",
        "read_raw_csv",
        "state_delay_t_tests",
        "top_state_delay_ci",
    ],
)
def test_no_cross_joins_and_no_python_workers(spark, awkward_market, name):
    plan = explain_plan(QUERIES[name](spark, awkward_market))
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython|InPandas|InArrow", plan
    )
