"""Retention analysis: repurchase rates, timing and their relationship to delivery performance.

Unpartitioned windows run only on aggregates with one row per day, month pair or score combination.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.frames import combine_summaries, create_local_dataframe
from orderlens.functions import rules
from orderlens.functions.measures import TOTAL_TYPE, money_total
from orderlens.functions.times import date_of, month_label, month_number
from orderlens.operators import users as user_models
from orderlens.operators.stats import inference
from orderlens.operators.stats.clustering import kmeans
from orderlens.operators.stats.features import standardize
from orderlens.operators.stats.logistic import INTERCEPT, FitError, logit_fit
from orderlens.operators.users import eligible_first_orders, eligible_users
from orderlens.sources.scratch import materialize

logger = logging.getLogger(__name__)

REPURCHASE_FLAG = "repurchase_within_90d"

_T_TEST_ALIASES = {
    "n_0": "n_churned",
    "n_1": "n_returning",
    "mean_0": "mean_delay_churned",
    "mean_1": "mean_delay_returning",
}


def repurchase_rate(users: DataFrame) -> DataFrame:
    """Return one row with the 90-day repurchase and churn rates of eligible users."""
    counts = users.selectExpr(
        "count(*) AS users",
        "count_if(eligible_repurchase_90d = 1) AS eligible_users",
        f"count_if({REPURCHASE_FLAG} = 1) AS returning_users",
    )
    rate = F.try_divide("returning_users", "eligible_users")
    return counts.withColumns({"repurchase_rate": rate, "churn_rate": 1 - rate})


def ltv_comparison(users: DataFrame) -> DataFrame:
    """Return one row with the mean 90-day value and mean lifetime value across all users."""
    return users.selectExpr(
        "double(sum(monetary_90d)) / count(monetary_90d) AS mean_monetary_90d",
        "double(sum(monetary_long)) / count(monetary_long) AS mean_monetary_long",
    )


def ltv_sample(
    users: DataFrame, n: int = 20_000, seed: int = inference.DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible uniform sample of users for plotting 90-day against lifetime value."""
    user_values = users.select("user_id", "monetary_90d", "monetary_long")
    return inference.sample_rows(user_values, "user_id", n, seed)


def delay_t_test(users: DataFrame) -> DataFrame:
    """Run Welch's t-test on eligible users' mean delay (churned minus returning), as one row."""
    result = inference.welch_t_test(
        eligible_users(users), "avg_delay_days", REPURCHASE_FLAG
    )
    return result.withColumnsRenamed(_T_TEST_ALIASES)


def state_delay_t_tests(
    users: DataFrame, states: Sequence[str] | None = None
) -> DataFrame:
    """Run the delay t-test stratified by primary state to control for geography."""
    results = inference.stratified_t_test(
        eligible_users(users),
        "avg_delay_days",
        REPURCHASE_FLAG,
        "primary_state",
        states,
    )
    return results.withColumnsRenamed(_T_TEST_ALIASES)


def cohort_delay_t_tests(users: DataFrame) -> DataFrame:
    """Run the delay t-test stratified by first purchase month to control for seasonality."""
    cohorts = eligible_users(users).withColumn(
        "cohort_month", month_label("first_order_date")
    )
    results = inference.stratified_t_test(
        cohorts, "avg_delay_days", REPURCHASE_FLAG, "cohort_month"
    )
    return results.withColumnsRenamed(_T_TEST_ALIASES)


def repurchase_diagnosis(users: DataFrame) -> DataFrame:
    """Combine the repurchase rate, LTV comparison and delay t-test into one row."""
    return combine_summaries(
        repurchase_rate(users), ltv_comparison(users), delay_t_test(users)
    )


def top_states(users: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` primary states with the most eligible users."""
    return (
        eligible_users(users)
        .filter("primary_state IS NOT NULL")
        .groupBy("primary_state")
        .agg(F.count("*").alias("state_users"))
        .orderBy(F.desc("state_users"), "primary_state")
        .limit(k)
    )


def top_state_delay_ci(users: DataFrame, k: int = 3) -> DataFrame:
    """Return mean delay with 95% CIs for returning and churned users in the top ``k`` states."""
    top_state_users = eligible_users(users).join(
        F.broadcast(top_states(users, k)), "primary_state"
    )
    group_cols = ["primary_state", REPURCHASE_FLAG, "state_users"]
    intervals = inference.group_mean_ci(
        top_state_users, "avg_delay_days", group_cols, "user_id"
    )
    return intervals.withColumnsRenamed({"n": "users", "mean": "mean_delay"})


def cohort_retention(obt: DataFrame) -> DataFrame:
    """Return retention and GMV per monthly cohort for each observed month since acquisition."""
    monthly_activity = (
        obt.filter("user_id IS NOT NULL AND purchase_month IS NOT NULL")
        .groupBy("user_id", "purchase_month")
        .agg(F.sum("gmv").alias("gmv"))
        .withColumn(
            "cohort_month", F.min("purchase_month").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_month", month_number("purchase_month").alias("month"))
        .agg(F.count("*").alias("buyers"), F.sum("gmv").alias("spent"))
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("month")
    last_month = F.max("month").over(Window.partitionBy())
    # Fill gaps by expanding each active month to cover the inactive months that follow it.
    all_months = monthly_activity.withColumns(
        {
            "cohort_users": F.first("buyers").over(cohort_window),
            "first_month": F.first("month").over(cohort_window),
            "spent_so_far": F.sum("spent").over(cohort_window),
            "until": F.coalesce(F.lead("month").over(cohort_window) - 1, last_month),
        }
    ).withColumn("observed", F.explode(F.sequence("month", "until")))
    return all_months.selectExpr(
        "cohort_month",
        "observed - first_month AS month_offset",
        "cohort_users",
        "if(observed = month, buyers, 0) AS active_users",
        "if(observed = month, buyers, 0) / cohort_users AS retention",
        f"CAST(if(observed = month, spent, 0) AS {TOTAL_TYPE}) AS gmv",
        "double(spent_so_far) / cohort_users AS cumulative_gmv_per_user",
    )


def repurchase_survival(obt: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier cumulative repurchase rate by days since the first order.

    Unlike the 90-day rate, this includes recent users, right-censored at the end of observation.
    """
    users = user_models.purchase_dates(
        obt.filter("user_id IS NOT NULL"), date_of("purchase_ts")
    )
    end_date = F.coalesce("return_date", user_models.latest_purchase_date(obt))
    daily_counts = (
        users.filter("first_order_date IS NOT NULL")
        .withColumn("day_no", F.datediff(end_date, "first_order_date"))
        .groupBy("day_no")
        .agg(F.count("*").alias("users"), F.count("return_date").alias("returned"))
        .withColumn("at_risk", F.sum("users").over(Window.orderBy(F.desc("day_no"))))
    )
    survival_prob = F.product(F.expr("1 - returned / at_risk")).over(
        Window.orderBy("day_no")
    )
    return daily_counts.select(
        "day_no",
        "at_risk",
        "returned",
        F.expr("users - returned AS censored"),
        (1 - survival_prob).alias("cumulative_rate"),
    )


def first_experience_repurchase(obt: DataFrame) -> DataFrame:
    """Return 90-day repurchase rates by first-order delivery status, review and voucher use."""
    is_bad_review = rules.bad_review()
    band = (
        F.when(is_bad_review == 1, "bad")
        .when(is_bad_review == 0, "not_bad")
        .otherwise("none")
    )
    group_rates = (
        eligible_first_orders(
            obt, ["delivery_status", "review_score", "is_voucher_user"]
        )
        .groupBy("delivery_status", band.alias("review_band"), "is_voucher_user")
        .agg(
            F.count("*").alias("users"),
            F.sum(REPURCHASE_FLAG).alias("returning_users"),
            F.avg(REPURCHASE_FLAG).alias("repurchase_rate"),
        )
    )
    overall_rate = F.expr("sum(returning_users) OVER () / sum(users) OVER ()")
    return group_rates.withColumn("lift", F.try_divide("repurchase_rate", overall_rate))


def repurchase_logit(obt: DataFrame) -> DataFrame:
    """Fit a logit model of 90-day repurchase on first-order delay, basket, freight and voucher use.

    Estimates are null if there is no unique finite solution. Runs Spark jobs.
    """
    spark = obt.sparkSession
    numeric_cols = ("delay_days", "gmv", "items_cnt", "freight_value")
    terms = {
        **{f"z_{name}": name for name in numeric_cols},
        "is_voucher_user": "is_voucher_user",
    }
    first_orders = eligible_first_orders(obt, list(terms.values())).filter(
        "delay_days IS NOT NULL"
    )
    first_orders = materialize(
        first_orders.selectExpr(
            REPURCHASE_FLAG, *(f"double({t}) {t}" for t in terms.values())
        )
    )
    try:
        model = logit_fit(
            standardize(first_orders, numeric_cols), REPURCHASE_FLAG, list(terms)
        )
        estimates, user_count = model.coefficients(spark, terms), model.rows
    except FitError as error:
        logger.warning("The repurchase model has no estimates: %s", error)
        null_rows = [(term, None, None) for term in (INTERCEPT, *terms.values())]
        estimates = create_local_dataframe(
            spark, null_rows, "term string, coefficient double, std_error double"
        )
        user_count = first_orders.count()
    return estimates.selectExpr(
        "term",
        f"{user_count}L AS users",
        "coefficient",
        "std_error",
        "coefficient / std_error AS z_value",
        "exp(coefficient) AS odds_ratio",
    )


def rfm_segment_summary(rfm: DataFrame) -> DataFrame:
    """Summarize each RFM score combination, including its share of users and total spend."""
    score_cols = ("r_score", "f_score", "m_score")
    segments = rfm.groupBy(*score_cols).agg(
        F.count("*").alias("users"),
        money_total("monetary").alias("monetary"),
        F.avg("recency_days").alias("mean_recency_days"),
        F.avg("frequency").alias("mean_frequency"),
    )
    return segments.selectExpr(
        *score_cols,
        "users",
        "users / sum(users) OVER () AS user_share",
        "monetary",
        "try_divide(double(monetary), double(sum(monetary) OVER ())) AS monetary_share",
        "mean_recency_days",
        "mean_frequency",
    )


def approx_value_tiles(
    users: DataFrame, num_tiles: int = 5, accuracy: int = 10_000
) -> DataFrame:
    """Score spend and value using approximate quantiles, with rank error within ``1 / accuracy``.

    Unlike exact ntiles, equal amounts always get equal scores. Scans its input twice.
    """
    scores = user_models.AMOUNT_SCORES
    probabilities = F.lit([tile / num_tiles for tile in range(1, num_tiles)])
    amounts = {score: F.expr(f"double({amount})") for score, amount in scores.items()}
    quantiles = (
        F.percentile_approx(a, probabilities, accuracy).alias(s)
        for s, a in amounts.items()
    )
    with_boundaries = users.withColumn("cuts", users.agg(F.struct(*quantiles)).scalar())

    def build_score_expr(name: str) -> str:
        comparisons = (
            f"int(double({scores[name]}) > cuts.{name}[{i}])"
            for i in range(num_tiles - 1)
        )
        return f"1 + {' + '.join(comparisons)} AS {name}"

    return with_boundaries.selectExpr(
        "user_id", *scores.values(), *map(build_score_expr, scores)
    )


def user_value_clusters(users: DataFrame, k: int = 5) -> DataFrame:
    """Cluster users with non-null IDs by recency, log frequency and log spend using k-means.

    Clusters are numbered from 1 by ascending spend. Runs Spark jobs; pass a materialized table.
    """
    # Z-scores are shift-invariant, so the reference date for recency does not matter.
    measures = users.filter(
        "user_id IS NOT NULL AND last_order_date IS NOT NULL"
    ).selectExpr(
        "user_id",
        "-unix_date(last_order_date) AS recency",
        "ln(frequency) AS frequency",
        "log1p(greatest(double(monetary), 0D)) AS monetary",
    )
    measure_cols = measures.columns[1:]
    feature_cols = [f"z_{name}" for name in measure_cols]
    points = (
        standardize(measures, measure_cols).select("user_id", *feature_cols).fillna(0.0)
    )
    cluster, centroids = kmeans(points, feature_cols, k)
    spend_rank = (
        centroids[:, feature_cols.index("z_monetary")].argsort().argsort() + 1
    ).tolist()
    return points.withColumn(
        "cluster_no", F.get(F.lit(spend_rank).cast("array<int>"), cluster)
    )
