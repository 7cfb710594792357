"""Data quality reports for the warehouse models, and the quality gate that evaluates them.

Metrics are computed from the input tables, independently of the code that built them, so that
corrupted models are detected. Each report scans its inputs several times; pass materialized tables.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.frames import combine_summaries, union_by_name
from orderlens.functions import rules
from orderlens.functions.measures import TOTAL_TYPE, count_total, money_total
from orderlens.functions.parsing import read_money, read_time
from orderlens.operators.quality import checks
from orderlens.sources.key_filter import split_by_bloom_filter
from orderlens.sources.scratch import materialize

# Maps a metric to the reference metric it must equal. All other checks expect 0.
EXPECTED_METRICS = {
    "obt_rows": "raw_rows",
    "obt_gmv": "raw_gmv",
    "first_order_rows": "obt_users",
    "first_order_users": "obt_users",
    "metrics_rows": "obt_users",
}

# Warning-only checks, because real exports contain a few violations.
ADVISORY_CHECKS = ("null_users", "null_delays", "users_missing_first_order_categories")

TOLERANCES = {"obt_gmv": Decimal("0.01")}

# Order model columns read by dq_obt_report.
CHECKED_ORDER_COLUMNS = (
    "order_id",
    "user_id",
    "gmv",
    "delay_days",
    "delivery_status",
    "review_score",
    "has_review",
)


def order_consistency_rules() -> dict[str, Column]:
    """Return named predicates that are true when an order's columns are inconsistent."""
    status = F.col("delivery_status")
    delay = F.col("delay_days")
    return {
        "has_review_mismatch": F.expr("has_review = int(review_score IS NULL)"),
        "ontime_but_positive_delay": (status == rules.ON_TIME) & (delay > 0),
        "late_but_non_positive_delay": (
            status.isin(rules.LATE_SMALL, rules.LATE_SEVERE) & (delay <= 0)
        ),
    }


def order_row_count(obt: DataFrame, orders: DataFrame) -> DataFrame:
    """Count order model rows (``obt_rows``) and delivered raw orders (``raw_rows``)."""
    has_delivery_time = F.isnotnull(read_time("order_delivered_customer_date"))
    is_delivered = (F.col("order_status") == rules.DELIVERED) & has_delivery_time
    return checks.dq_row_count(obt, orders, is_delivered).toDF("obt_rows", "raw_rows")


def order_amount(obt: DataFrame, payments: DataFrame) -> DataFrame:
    """Sum order model GMV (``obt_gmv``) and raw payments for the same orders (``raw_gmv``)."""
    amounts = checks.dq_amount(
        obt, payments, "order_id", "gmv", read_money("payment_value")
    )
    return amounts.toDF("obt_gmv", "raw_gmv")


def dq_obt_report(obt: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return twelve source reconciliation and consistency metrics for the order model."""
    metrics = {
        "duplicate_orders": checks.count_duplicate_rows(["order_id"]),
        "null_users": checks.count_incomplete_rows(["user_id"]),
        "null_delays": checks.count_incomplete_rows(["delay_days"]),
        "invalid_has_review": checks.count_invalid_rows(
            "has_review", (0, 1), nullable=False
        ),
        "invalid_review_score_domain": checks.count_invalid_rows(
            "review_score", rules.REVIEW_SCALE, nullable=True
        ),
        **{
            name: F.count_if(violation)
            for name, violation in order_consistency_rules().items()
        },
    }
    return combine_summaries(
        order_row_count(obt, orders),
        order_amount(obt, payments),
        obt.agg(*(metric.alias(name) for name, metric in metrics.items())),
    )


def dq_first_order_definition(first_order: DataFrame, obt: DataFrame) -> DataFrame:
    """Count first orders that are not in ``obt``, belong to another user or are not the earliest.

    A row matching its user's earliest order is known to exist and belong to that user, so only
    the remaining rows and those with duplicate order IDs need a join on order ID. Runs Spark jobs.
    """
    valid_orders = obt.dropna(subset=["user_id", "purchase_ts", "order_id"])
    expected = valid_orders.groupBy("user_id").agg(
        F.expr("min(struct(purchase_ts, order_id)) earliest")
    )
    with_earliest = first_order.join(expected, "user_id", "left")
    is_earliest = "first_order_id = earliest.order_id AND first_purchase_ts = earliest.purchase_ts"
    unverified = materialize(with_earliest.filter(f"({is_earliest}) IS NOT TRUE"))
    ordering_metrics = unverified.selectExpr(
        "count_if(first_purchase_ts <> earliest.purchase_ts) AS first_order_not_min_purchase_ts",
        "count_if(first_order_id <> earliest.order_id) AS first_order_tie_break_mismatch",
    )

    def with_id_hash(df: DataFrame, id_col: str) -> DataFrame:
        typed_id = F.col(id_col).cast(obt.schema["order_id"].dataType)
        return df.withColumn("id_hash", F.xxhash64(typed_id))

    orders = with_id_hash(
        obt.selectExpr("order_id", "user_id AS buyer", "purchase_ts"), "order_id"
    )
    duplicates = orders.groupBy("id_hash").count().filter("count > 1")
    candidate_keys = union_by_name(
        [with_id_hash(unverified, "first_order_id"), duplicates]
    ).select("id_hash")
    stored, _ = split_by_bloom_filter(
        with_id_hash(first_order, "first_order_id"), candidate_keys, ["id_hash"]
    )
    actual, _ = split_by_bloom_filter(orders, candidate_keys, ["id_hash"])
    with_actual = stored.join(actual, F.expr("first_order_id = order_id"), "left")
    fk_metrics = with_actual.selectExpr(
        "count_if(order_id IS NULL) AS first_order_missing_in_obt",
        "count_if(user_id <> buyer OR first_purchase_ts <> purchase_ts) AS first_order_fk_mismatch",
    )
    return combine_summaries(fk_metrics, ordering_metrics)


def dq_first_order_report(
    obt: DataFrame, first_order: DataFrame, bridge: DataFrame
) -> DataFrame:
    """Return thirteen quality metrics for the first-order table and its category bridge table."""
    bridge_keys = ["user_id", "category"]
    orphan_metrics = checks.dq_orphans(bridge, first_order, "user_id")
    metrics = combine_summaries(
        checks.dq_key_coverage(first_order, obt, "user_id"),
        checks.dq_not_null(
            first_order, ["user_id", "first_order_id", "first_purchase_ts"]
        ),
        bridge.agg(
            checks.count_duplicate_rows(bridge_keys).alias("surplus_pairs"),
            checks.count_incomplete_rows(bridge_keys).alias("incomplete_pairs"),
        ),
        orphan_metrics.select("orphan_rows", "childless_parents"),
        dq_first_order_definition(first_order, obt),
    )
    return metrics.selectExpr(
        "parent_keys AS obt_users",
        "child_rows AS first_order_rows",
        "child_keys AS first_order_users",
        "surplus_rows AS first_order_duplicate_users",
        "surplus_pairs AS first_order_categories_duplicate_pairs",
        "incomplete_rows AS first_order_null_required",
        "incomplete_pairs AS first_order_categories_null_required",
        "first_order_missing_in_obt",
        "orphan_rows AS first_order_categories_orphan_users",
        "first_order_not_min_purchase_ts",
        "first_order_fk_mismatch",
        "first_order_tie_break_mismatch",
        "childless_parents AS users_missing_first_order_categories",
    )


def dq_user_metrics_report(metrics: DataFrame, obt: DataFrame) -> DataFrame:
    """Reconcile the user model's user, order and GMV totals, and check its internal consistency."""
    user_summary = metrics.agg(
        F.count("*").alias("metrics_rows"),
        count_total("frequency").alias("metrics_orders"),
        money_total("monetary").alias("metrics_gmv"),
        F.expr(
            "count_if(monetary_365d NOT BETWEEN monetary_90d AND monetary_long) AS windows"
        ),
        F.expr(
            "count_if((eligible_repurchase_90d <=> 1) = (repurchase_within_90d IS NULL)) AS flags"
        ),
        F.expr("count_if(repurchase_within_90d = 1 AND frequency < 2) AS singles"),
    )
    order_summary = obt.agg(
        F.count_distinct("user_id").alias("obt_users"),
        F.count("*").alias("obt_rows"),
        money_total("gmv").alias("obt_gmv"),
    )
    return combine_summaries(user_summary, order_summary).selectExpr(
        "metrics_rows",
        "obt_users",
        "metrics_orders",
        "obt_rows",
        "metrics_gmv",
        "obt_gmv",
        "windows AS window_order_violations",
        "flags AS eligibility_mismatch",
        "singles AS repurchase_without_second_order",
    )


def dq_payment_mismatch(
    obt: DataFrame, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Return orders whose payments differ from prices plus freight by more than ``tolerance``."""
    reason = (
        F.when(F.col("items_cnt") == 0, "no_lines")
        .when(F.col("gmv") == 0, "unpaid")
        .when(F.col("difference") > 0, "overpaid")
        .otherwise("underpaid")
    )
    return (
        obt.withColumn("billed", F.expr("items_value + freight_value").cast(TOTAL_TYPE))
        .withColumn("difference", F.expr("gmv - billed").cast(TOTAL_TYPE))
        .filter(F.abs("difference") > F.lit(tolerance))
        .select("order_id", "gmv", "billed", "difference", reason.alias("reason"))
    )


def dq_stale_first_orders(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Diff two versions of the first-order table by user, ignoring null user IDs."""

    def select_with_prefix(first_order: DataFrame, prefix: str) -> DataFrame:
        return first_order.filter("user_id IS NOT NULL").selectExpr(
            "user_id",
            f"first_order_id AS {prefix}_order_id",
            f"first_purchase_ts AS {prefix}_purchase_ts",
        )

    joined = select_with_prefix(stored, "stored").join(
        select_with_prefix(current, "current"), "user_id", "full"
    )
    change_type = (
        F.when(F.isnull("stored_order_id"), "new_user")
        .when(F.isnull("current_order_id"), "lost_user")
        .when(F.expr("stored_order_id <> current_order_id"), "other_order")
        .when(~F.equal_null("stored_purchase_ts", "current_purchase_ts"), "other_time")
    )
    diff = joined.select("user_id", change_type.alias("finding"), *joined.columns[1:])
    return diff.filter("finding IS NOT NULL")


def dq_gate(
    reports: Sequence[DataFrame], tolerances: Mapping[str, Decimal | int] = TOLERANCES
) -> DataFrame:
    """Convert one-row reports to one row per check, with status ``pass``, ``warn`` or ``fail``."""
    metrics = combine_summaries(*reports)

    def build_check(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("check_name"),
            F.expr(f"CAST(coalesce(`{name}`, 0) AS {TOTAL_TYPE}) AS observed"),
            F.expr(
                f"CAST(coalesce({EXPECTED_METRICS.get(name, 0)}, 0) AS {TOTAL_TYPE}) expected"
            ),
            F.expr(
                f"CAST({Decimal(tolerances.get(name, 0))} AS {TOTAL_TYPE}) AS tolerance"
            ),
        )

    check_names = [
        name for name in metrics.columns if name not in EXPECTED_METRICS.values()
    ]
    status = (
        F.when(F.expr("abs(observed - expected) <= tolerance"), "pass")
        .when(F.col("check_name").isin(*ADVISORY_CHECKS), "warn")
        .otherwise("fail")
    )
    check_results = metrics.select(F.inline(F.array(*map(build_check, check_names))))
    return check_results.withColumn("status", status).drop("tolerance")
