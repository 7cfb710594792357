"""Daily snapshots of the open order backlog.

Orders are never exploded into one row per day. Each change in an order's stage or lateness
increments one count and decrements another, and daily totals are running sums of those deltas.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import rules
from orderlens.functions.measures import TOTAL_TYPE
from orderlens.functions.parsing import read_time
from orderlens.functions.times import date_of
from orderlens.operators.orders import order_payment_rollup, with_buyer, with_milestones


def with_end_timestamp(orders: DataFrame, closures: DataFrame) -> DataFrame:
    """Add milestones and ``ended_ts`` to current orders that are open or have a known end time.

    An order ends when it is delivered or, if it is now canceled or unavailable, when it was first
    closed, whichever came first. Open orders are kept without an end timestamp. Any other order
    without one ended at an unknown time and is dropped.
    """
    first_closures = closures.groupBy("order_id").agg(
        F.min(read_time("closed_at")).alias("closed_ts")
    )
    is_closed = F.col("order_status").isin(*rules.CLOSED_STATUSES)
    return (
        with_milestones(orders)
        .join(first_closures, "order_id", "left")
        .withColumn(
            "ended_ts", F.least("delivered_ts", F.when(is_closed, F.col("closed_ts")))
        )
        .filter(F.isnotnull("ended_ts") | rules.is_open())
    )


def open_order_backlog(
    orders: DataFrame,
    closures: DataFrame,
    customers: DataFrame,
    payments: DataFrame,
    now: datetime,
) -> DataFrame:
    """Return open and late order counts and GMV by state and stage, per midnight up to ``now``."""
    cutoff_day = F.unix_date(F.lit(now.date().isoformat()).cast("date")) + 1
    due_day = F.unix_date(date_of("estimated_ts"))
    event_days = {
        "opens": _ceil_to_day_number("purchase_ts"),
        "ends": F.least(_ceil_to_day_number("ended_ts"), cutoff_day),
        "approved": _ceil_to_day_number("approved_ts"),
        "shipped": _ceil_to_day_number("carrier_ts"),
        "late": due_day + 1,
        "severe": due_day + 1 + rules.SEVERE_AFTER_DAYS,
    }
    transition_days = F.filter(
        F.array(*event_days), lambda day: day.between(F.col("opens"), F.col("ends"))
    )
    stage_sql = "CASE WHEN shipped <= since THEN 'shipped' WHEN approved <= since THEN 'approved'"
    intervals = (
        with_buyer(
            with_end_timestamp(orders, closures)
            .withColumns(event_days)
            .filter("opens < ends"),
            customers,
        )
        .join(order_payment_rollup(payments), "order_id", "left")
        .withColumn("turns", F.sort_array(F.array_distinct(transition_days)))
        .selectExpr(
            "*", "posexplode(slice(turns, 1, size(turns) - 1)) AS (turn, since)"
        )
        .withColumn("stage", F.expr(f"{stage_sql} ELSE 'created' END"))
    )
    metrics = {
        "open_orders": "sign",
        "late_small": "if(late <= since AND since < severe, sign, 0)",
        "late_severe": "if(severe <= since, sign, 0)",
        "gmv": "nvl(if(sign > 0, gmv, -gmv), 0)",
    }
    # Each (state, stage) partition has at most one row per calendar day.
    daily_window = Window.partitionBy("customer_state", "stage").orderBy("day")
    return (
        intervals.selectExpr(
            "*", "stack(2, since, 1, turns[turn + 1], -1) AS (day, sign)"
        )
        .groupBy("customer_state", "stage", "day")
        .agg(*(F.expr(f"sum({delta}) AS {name}") for name, delta in metrics.items()))
        .withColumns({name: F.sum(name).over(daily_window) for name in metrics})
        .withColumn("until", F.lead("day").over(daily_window))
        .filter("open_orders > 0")
        .withColumn("day", F.explode(F.sequence("day", F.col("until") - 1)))
        .selectExpr(
            "date_from_unix_date(day) AS backlog_date",
            "customer_state",
            "stage",
            *metrics,
        )
        .withColumn("gmv", F.col("gmv").cast(TOTAL_TYPE))
    )


def _ceil_to_day_number(timestamp_col: str) -> Column:
    """Return the first midnight at or after a timestamp, as days since the Unix epoch."""
    is_after_midnight = F.col(timestamp_col) > date_of(timestamp_col).cast(
        "timestamp_ntz"
    )
    return F.unix_date(date_of(timestamp_col)) + is_after_midnight.cast("int")
