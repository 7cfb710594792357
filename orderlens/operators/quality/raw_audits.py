"""Raw layer audits that detect data the models would drop, misparse or double-count."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.frames import prepend_labels, create_local_dataframe, union_by_name
from orderlens.functions import rules
from orderlens.functions.measures import count_total, money_total
from orderlens.functions.parsing import read_money, read_time, read_whole
from orderlens.functions.times import seconds_between
from orderlens.operators.orders import MILESTONES, with_milestones
from orderlens.operators.quality.checks import dq_orphans
from orderlens.sources.raw import RawTables


@dataclass(frozen=True)
class Conversion:
    """The parser and optional valid range for a raw column that the models convert."""

    column: str
    read: Callable[[str], Column]
    lowest: int | None = None
    highest: int | None = None


CONVERSIONS = {
    "raw_orders": [Conversion(column, read_time) for column in MILESTONES.values()],
    "raw_order_items": [
        Conversion("order_item_id", read_whole, lowest=1),
        Conversion("shipping_limit_date", read_time),
        Conversion("price", read_money, lowest=0),
        Conversion("freight_value", read_money, lowest=0),
    ],
    "raw_order_payments": [Conversion("payment_value", read_money, lowest=0)],
    "raw_order_reviews": [
        Conversion(
            "review_score", read_whole, min(rules.REVIEW_SCALE), max(rules.REVIEW_SCALE)
        )
    ],
}

# Expected unique keys as (table, key columns).
EXPECTED_KEYS = (
    ("raw_orders", ("order_id",)),
    ("raw_orders", ("customer_id",)),
    ("raw_order_items", ("order_id", "order_item_id")),
    ("raw_order_payments", ("order_id", "payment_sequential")),
    ("raw_order_reviews", ("review_id",)),
    ("raw_order_reviews", ("order_id",)),
)

# Foreign keys as (child table, key column, parent table).
FOREIGN_KEYS = (
    ("raw_orders", "customer_id", "raw_customers"),
    ("raw_order_items", "order_id", "raw_orders"),
    ("raw_order_payments", "order_id", "raw_orders"),
    ("raw_order_reviews", "order_id", "raw_orders"),
    ("raw_order_items", "product_id", "raw_products"),
    ("raw_order_items", "seller_id", "raw_sellers"),
    ("raw_products", "product_category_name", "category_translation"),
)

# Maps each rule to its milestones in the expected order: (earlier, later).
_SEQUENCE_RULES = {
    "approved_before_purchase": ("purchase_ts", "approved_ts"),
    "carrier_before_approved": ("approved_ts", "carrier_ts"),
    "delivered_before_carrier": ("carrier_ts", "delivered_ts"),
}

_OUTCOMES = ("modelled", "no_delivery_time", "not_delivered", "unknown_order")


def dq_source_reconciliation(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Aggregate raw orders, payments and line items by outcome: modelled, or exclusion reason."""
    outcome = (
        F.when(~F.col("order_status").eqNullSafe(rules.DELIVERED), "not_delivered")
        .when(F.isnull("delivered_ts"), "no_delivery_time")
        .otherwise("modelled")
    )
    payments_and_items = union_by_name(
        [
            payments.select("order_id", F.lit(1), read_money("payment_value")).toDF(
                "order_id", "payment_rows", "paid"
            ),
            items.select("order_id", F.lit(1), read_money("price")).toDF(
                "order_id", "line_rows", "line_value"
            ),
        ]
    )
    totals = [
        count_total("payment_rows").alias("payment_rows"),
        money_total("paid").alias("paid"),
        count_total("line_rows").alias("line_rows"),
        money_total("line_value").alias("line_value"),
    ]
    per_order = (
        with_milestones(orders)
        .select("order_id", outcome.alias("outcome"))
        .join(payments_and_items.groupBy("order_id").agg(*totals), "order_id", "full")
        .fillna("unknown_order", "outcome")
    )
    all_outcomes = create_local_dataframe(
        orders.sparkSession, zip(_OUTCOMES), "outcome string"
    )
    by_outcome = union_by_name([per_order, all_outcomes]).groupBy("outcome")
    return by_outcome.agg(F.count("order_id").alias("orders"), *totals)


def audit_key_uniqueness(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return uniqueness metrics for ``keys``, including duplicate and conflicting key counts.

    Rows are compared by a 64-bit hash to avoid shuffling long strings.
    """
    checked = df.dropna(subset=list(keys)) if len(keys) == 1 else df
    # xxhash64 skips nulls, so prefix each value with a null indicator.
    row_hash = F.expr(
        f"xxhash64({', '.join(f'`{c}` IS NULL, `{c}`' for c in df.columns)})"
    )
    per_key = checked.groupBy(*keys).agg(
        F.count("*").alias("n"), (F.min(row_hash) < F.max(row_hash)).alias("conflicts")
    )
    return per_key.selectExpr(
        "coalesce(sum(n), 0) AS checked_rows",
        "count(*) AS distinct_keys",
        "coalesce(sum(n - 1), 0) AS surplus_rows",
        "count_if(conflicts) AS conflicting_keys",
        "coalesce(max(n), 0) AS max_rows_per_key",
    )


def dq_unique_keys(raw: RawTables) -> DataFrame:
    """Run ``audit_key_uniqueness`` for each expected unique key in the raw layer."""
    return union_by_name(
        prepend_labels(
            audit_key_uniqueness(raw[table], keys),
            table_name=table,
            key_name="+".join(keys),
        )
        for table, keys in EXPECTED_KEYS
    )


def dq_foreign_keys(raw: RawTables) -> DataFrame:
    """Run ``dq_orphans`` for each foreign key in the raw layer."""
    return union_by_name(
        prepend_labels(
            dq_orphans(raw[child], raw[parent], key),
            child_table=child,
            key_column=key,
            parent_table=parent,
        )
        for child, key, parent in FOREIGN_KEYS
    )


def dq_value_audit(raw: RawTables) -> DataFrame:
    """Count null, unparseable, out-of-range and valid values for each converted column."""

    def count_values(conversion: Conversion) -> Column:
        value = F.col(f"{conversion.column}_value")
        is_out_of_range = (value < conversion.lowest) | (value > conversion.highest)
        return F.struct(
            F.lit(conversion.column).alias("column_name"),
            F.count(conversion.column).alias("present"),
            F.count(value).alias("readable"),
            F.count_if(is_out_of_range).alias("outside"),
        )

    def audit_table(table: str, conversions: list[Conversion]) -> DataFrame:
        parsed = raw[table].withColumns(
            {f"{c.column}_value": c.read(c.column) for c in conversions}
        )
        return parsed.agg(
            F.lit(table).alias("table_name"),
            F.count("*").alias("row_count"),
            F.array(*map(count_values, conversions)).alias("columns"),
        )

    audits = union_by_name(
        audit_table(table, conversions) for table, conversions in CONVERSIONS.items()
    )
    return audits.selectExpr("*", "inline(columns)").selectExpr(
        "table_name",
        "column_name",
        "row_count",
        "row_count - present AS null_count",
        "present - readable AS unreadable_count",
        "outside AS out_of_range_count",
        "readable - outside AS valid_count",
    )


def dq_unreadable_values(raw: RawTables) -> DataFrame:
    """Return each non-null value that fails to parse, with its table, column and order ID."""

    def find_parse_failures(table: str, conversions: list[Conversion]) -> DataFrame:
        failure_exprs = {
            c.column: F.when(F.isnull(c.read(c.column)), F.col(c.column))
            for c in conversions
        }
        values = raw[table].withColumns(failure_exprs)
        unpivoted = values.unpivot(
            "order_id", list(failure_exprs), "column_name", "raw_value"
        )
        return prepend_labels(
            unpivoted.filter("raw_value IS NOT NULL"), table_name=table
        )

    failures = union_by_name(
        find_parse_failures(table, conversions)
        for table, conversions in CONVERSIONS.items()
    )
    return failures.select("table_name", "column_name", "order_id", "raw_value")


def dq_milestone_consistency(orders: DataFrame) -> DataFrame:
    """Return one row per order and violated rule: out-of-order timestamps or a status mismatch."""
    is_delivered = F.col("order_status").eqNullSafe(rules.DELIVERED)
    has_delivery_time = F.isnotnull("delivered_ts")
    null_gap = F.lit(None).cast("long")
    gaps = {
        name: seconds_between(later, earlier)
        for name, (earlier, later) in _SEQUENCE_RULES.items()
    }
    rule_exprs = {
        **{name: (gap > 0, gap) for name, gap in gaps.items()},
        "delivered_without_time": (is_delivered & ~has_delivery_time, null_gap),
        "time_without_delivered": (~is_delivered & has_delivery_time, null_gap),
    }
    stack_args = (
        arg for name, exprs in rule_exprs.items() for arg in (F.lit(name), *exprs)
    )
    by_rule = F.stack(F.lit(len(rule_exprs)), *stack_args).alias(
        "rule_name", "is_broken", "gap_seconds"
    )
    return (
        with_milestones(orders)
        .select("order_id", by_rule)
        .filter("is_broken")
        .drop("is_broken")
    )


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Return row, non-null, distinct and byte counts per column. All columns must be strings."""
    spark = next(iter(tables.values())).sparkSession
    column_metadata = create_local_dataframe(
        spark,
        [(t, c, i) for t, df in tables.items() for i, c in enumerate(df.columns, 1)],
        "table_name string, column_name string, column_position int",
    )
    values = union_by_name(
        prepend_labels(
            df.selectExpr("posexplode(array(*)) AS (place, value)"), table_name=table
        )
        for table, df in tables.items()
    )
    column_stats = (
        values.groupBy("table_name", F.expr("place + 1 AS column_position"), "value")
        .agg(F.count("*").alias("n"))
        .groupBy("table_name", "column_position")
        .agg(
            F.sum("n").alias("row_count"),
            F.expr("sum(n) FILTER (WHERE value IS NOT NULL) AS non_null_count"),
            F.count("value").alias("distinct_count"),
            F.expr("sum(n * octet_length(value)) AS total_bytes"),
        )
    )
    profile = column_metadata.join(
        column_stats, ["table_name", "column_position"], "left"
    ).fillna(0)
    return profile.select(*column_metadata.columns, *column_stats.columns[2:])
