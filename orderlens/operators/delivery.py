"""Delivery performance and its effect on review scores.

Unpartitioned windows run only on small aggregates with one row per weekday, month or day.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.frames import join_null_safe, combine_summaries
from orderlens.functions import rules
from orderlens.functions.measures import flag, money_total
from orderlens.functions.parsing import read_time
from orderlens.functions.times import hours_between, month_number
from orderlens.operators.orders import DURATION_COLUMNS
from orderlens.operators.stats.descriptive import describe, pearson, spearman
from orderlens.sources.scratch import materialize

TAIL_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_ROUTE_KEYS = ["seller_state", "customer_state"]


def rated_deliveries(obt: DataFrame) -> DataFrame:
    """Filter to orders with non-null ``review_score`` and ``delay_days``."""
    return obt.filter("review_score IS NOT NULL AND delay_days IS NOT NULL")


def review_coverage(obt: DataFrame) -> DataFrame:
    """Return one row with the order count, reviewed order count and review coverage."""
    return obt.selectExpr(
        "count(*) AS orders",
        "count(review_score) AS reviewed_orders",
        "try_divide(count(review_score), count(*)) AS review_coverage",
    )


def delay_score_correlation(obt: DataFrame) -> DataFrame:
    """Compute review coverage and the Pearson and Spearman correlations of delay and score.

    Negative delays are clipped to 0, since arriving even earlier can't raise a top score.
    Triggers Spark jobs and scans its input several times; pass a materialized table.
    """
    rated_orders = rated_deliveries(obt).withColumn(
        "lateness", F.greatest("delay_days", F.lit(0.0))
    )
    return combine_summaries(
        review_coverage(obt),
        pearson(rated_orders, "lateness", "review_score"),
        spearman(rated_orders, "lateness", "review_score"),
    )


def fulfillment_cliff(obt: DataFrame) -> DataFrame:
    """Compute the reviewed order count and the mean and median score per delivery status."""
    histogram = (
        obt.filter("review_score IS NOT NULL")
        .groupBy("delivery_status", "review_score")
        .agg(F.count("*").alias("orders"))
    )
    return summarize_scores(histogram).drop("bad_orders", "score_counts")


def summarize_scores(histogram: DataFrame) -> DataFrame:
    """Compute score statistics per delivery status from a histogram of ``orders`` by score."""
    return histogram.groupBy("delivery_status").agg(
        F.sum("orders").alias("orders"),
        F.sum(rules.bad_review() * F.col("orders")).alias("bad_orders"),
        F.expr("sum(double(review_score) * orders) / sum(orders) AS mean_score"),
        F.expr("percentile(review_score, 0.5, orders) AS median_score"),
        F.expr(
            "sort_array(collect_list(struct(review_score, orders))) AS score_counts"
        ),
    )


def delay_day_score_curve(obt: DataFrame) -> DataFrame:
    """Compute scores per day of delay (rounded up), with the ROC curve for predicting bad reviews."""
    by_day = (
        rated_deliveries(obt)
        .groupBy(F.ceil("delay_days").cast("int").alias("delay_day"))
        .agg(
            F.count("*").alias("orders"),
            F.avg("review_score").alias("mean_score"),
            F.sum(rules.bad_review()).alias("bad"),
        )
    )
    cumulative_window = Window.orderBy(F.desc("delay_day"))
    roc_rates = {
        name: F.try_divide(
            count.over(cumulative_window), count.over(Window.partitionBy())
        )
        for name, count in {
            "tpr": F.sum("bad"),
            "fpr": F.sum(F.expr("orders - bad")),
        }.items()
    }
    return by_day.withColumns({"bad_rate": F.expr("bad / orders"), **roc_rates}).drop(
        "bad"
    )


def delay_risk_monotone_fit(obt: DataFrame) -> DataFrame:
    """Fit bad-review risk as a non-decreasing function of the delay in hours (rounded up).

    The isotonic regression is fitted on one weighted point per hour rather than on individual
    orders. Triggers Spark jobs.
    """
    delay_hour = (
        F.ceil(hours_between("estimated_ts", "delivered_ts"))
        .cast("int")
        .alias("delay_hour")
    )
    by_hour = materialize(
        rated_deliveries(obt)
        .groupBy(delay_hour)
        .agg(
            F.count("*").alias("orders"), F.sum(rules.bad_review()).alias("bad_orders")
        )
    )
    if by_hour.isEmpty():
        return by_hour.withColumn("fitted_risk", F.lit(None).cast("double"))
    assembler = VectorAssembler(inputCols=["delay_hour"], outputCol="features")
    training_data = assembler.transform(
        by_hour.withColumn("label", F.expr("bad_orders / orders"))
    )
    model = IsotonicRegression(weightCol="orders", predictionCol="fitted_risk").fit(
        training_data
    )
    return model.transform(training_data).drop("features", "label")


def monthly_order_trend(obt: DataFrame) -> DataFrame:
    """Compute orders, buyers, new buyers, GMV, GMV growth, late rate and score by purchase month."""
    user_months = (
        obt.filter("purchase_month IS NOT NULL")
        .groupBy("user_id", "purchase_month")
        .agg(
            F.count("*").alias("orders"),
            F.sum("gmv").alias("gmv"),
            F.expr("count_if(delay_days > 0) AS late"),
            F.count("delay_days").alias("timed"),
            F.sum("review_score").alias("points"),
            F.count("review_score").alias("scored"),
        )
        .withColumn(
            "first_month", F.min("purchase_month").over(Window.partitionBy("user_id"))
        )
    )
    by_month = user_months.groupBy("purchase_month").agg(
        F.sum("orders").alias("orders"),
        F.count("user_id").alias("users"),
        F.expr(
            "count(user_id) FILTER (WHERE purchase_month = first_month) AS new_users"
        ),
        money_total("gmv").alias("gmv"),
        F.expr("try_divide(sum(late), sum(timed)) AS late_rate"),
        F.expr("try_divide(sum(points), sum(scored)) AS mean_score"),
    )
    gmv = F.col("gmv").cast("double")
    month_window = Window.orderBy(month_number("purchase_month"))
    prev_month_gmv = F.max(gmv).over(month_window.rangeBetween(-1, -1))
    growth = F.when(prev_month_gmv > 0, gmv / prev_month_gmv - 1).alias("gmv_growth")
    return by_month.select(
        "purchase_month",
        "orders",
        "users",
        "new_users",
        "gmv",
        growth,
        "late_rate",
        "mean_score",
    )


def weekday_handling_speed(obt: DataFrame) -> DataFrame:
    """Compare days from approval to carrier handover per purchase weekday with the overall mean."""
    dated_orders = obt.filter("purchase_dow IS NOT NULL")
    by_weekday = describe(
        dated_orders, "handling_days", ["purchase_dow"], {"p50": 0.5, "p90": 0.9}
    )
    overall_mean = "sum(value_count * mean_value) OVER () / sum(value_count) OVER ()"
    return by_weekday.selectExpr(
        "purchase_dow",
        "purchase_dow >= 6 AS is_weekend",
        "value_count AS orders",
        "mean_value AS mean_days",
        "p50 AS median_days",
        "p90 AS p90_days",
        f"mean_value - {overall_mean} AS gap_days",
    )


def route_fulfillment(
    obt: DataFrame, items: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Compute fulfillment times per route from seller state to customer state. Triggers Spark jobs.

    An order is counted once per distinct route among its lines.
    """
    origins = items.join(sellers, "seller_id", "left").select(
        "order_id", "seller_state"
    )
    stages = ("approve_hours", "handling_days", "shipping_days")
    is_severe = flag(F.col("delivery_status") == rules.LATE_SEVERE).alias("is_severe")
    order_routes = materialize(
        origins.groupBy("order_id")
        .agg(F.collect_set(F.struct("seller_state")).alias("states"))
        .join(obt, "order_id")
        .select(
            F.inline("states"),
            "customer_state",
            *stages,
            "total_fulfill_days",
            is_severe,
        )
    )
    means = order_routes.groupBy(_ROUTE_KEYS).agg(
        F.count("*").alias("orders"),
        *(F.avg(stage).alias(f"mean_{stage}") for stage in stages),
        F.avg("is_severe").alias("severe_late_rate"),
    )
    medians = describe(
        order_routes, "total_fulfill_days", _ROUTE_KEYS, {"median_total_days": 0.5}
    )
    return join_null_safe(means, medians, _ROUTE_KEYS, "left").select(
        *means.columns[:-1], "median_total_days", "severe_late_rate"
    )


def late_order_attribution(obt: DataFrame, items: DataFrame) -> DataFrame:
    """Break down each delivery status by whether a seller missed the carrier handover deadline."""
    deadlines = items.groupBy("order_id").agg(
        F.min(read_time("shipping_limit_date")).alias("due")
    )
    handover_status = (
        F.when(F.expr("carrier_ts > due"), "breached")
        .when(F.expr("carrier_ts <= due"), "kept")
        .otherwise(rules.UNKNOWN)
    )
    by_status = (
        obt.join(deadlines, "order_id", "left")
        .groupBy("delivery_status", handover_status.alias("handover"))
        .agg(
            F.count("*").alias("orders"),
            money_total("gmv").alias("gmv"),
            F.avg("review_score").alias("mean_score"),
        )
    )
    share = "orders / sum(orders) OVER (PARTITION BY delivery_status) AS status_share"
    return by_status.selectExpr(
        "delivery_status", "handover", "orders", share, "gmv", "mean_score"
    )


def approx_fulfillment_quantiles(
    obt: DataFrame,
    measures: Sequence[str] = DURATION_COLUMNS,
    quantiles: Mapping[str, float] = TAIL_QUANTILES,
    accuracy: int = 4000,
) -> DataFrame:
    """Estimate duration quantiles per customer state, with a relative rank error of ``1 / accuracy``."""
    probabilities = F.lit(list(quantiles.values()))
    sketches = (
        F.struct(
            F.lit(name).alias("measure_name"),
            F.count(name).alias("value_count"),
            F.percentile_approx(name, probabilities, accuracy).alias("estimates"),
        )
        for name in measures
    )
    return (
        obt.groupBy("customer_state")
        .agg(F.array(*sketches).alias("measures"))
        .select("customer_state", F.inline("measures"))
        .filter("value_count > 0")
        .withColumns({name: F.get("estimates", i) for i, name in enumerate(quantiles)})
        .drop("estimates")
    )
