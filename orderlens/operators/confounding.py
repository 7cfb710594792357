"""Test the association between first-order category and repurchase, controlling for confounders."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.distributions import normal_p_value
from orderlens.operators.retention import REPURCHASE_FLAG
from orderlens.operators.stats.descriptive import describe
from orderlens.operators.users import first_order_categories

# First-order columns used to stratify users.
CONTROL_COLUMNS = ("customer_state", "delivery_status", "gmv")


def hook_confounding_study(
    first_orders: DataFrame, lines: DataFrame, min_users: int = 500, alpha: float = 0.05
) -> DataFrame:
    """Compute and test the Mantel-Haenszel odds ratio of repurchase per first-order category.

    Users are stratified by state, delivery status and a median split of first-order GMV.
    ``q_value`` corrects for multiple testing. A category is ``confirmed`` if it has more than
    ``min_users`` users, more returning users than expected from its strata, and ``q_value`` below
    ``alpha``. Triggers Spark jobs; pass materialized ``eligible_first_orders`` output that
    includes the ``CONTROL_COLUMNS``.
    """
    median_gmv = (
        describe(first_orders, "gmv", quantiles={"median": 0.5})
        .select("median")
        .first()[0]
    )
    is_high_value = F.col("gmv").cast("double") > F.lit(median_gmv).cast("double")
    users = first_orders.withColumn(
        "stratum", F.struct(*CONTROL_COLUMNS[:2], is_high_value.alias("is_dear"))
    )
    stratum_totals = users.groupBy("stratum").agg(
        *_user_count_aggregates("total", "returned")
    )
    contingency_counts = (
        first_order_categories(users, lines, keep=["stratum", REPURCHASE_FLAG])
        .groupBy("category", "stratum")
        .agg(*_user_count_aggregates("n", "back"))
        .join(stratum_totals, "stratum")
    )
    concordant = "sum(back * (total - n - returned + back) / total)"
    discordant = "sum((n - back) * (returned - back) / total)"
    margin_product = "n * (total - n) * returned * (total - returned)"
    variance = f"sum(try_divide({margin_product}, total * total * (total - 1)))"
    z_score = F.expr(f"try_divide(sum(back - n * returned / total), sqrt({variance}))")
    test_results = contingency_counts.groupBy("category").agg(
        F.expr("bigint(sum(n)) AS users"),
        F.expr("bigint(sum(back)) AS returning_users"),
        F.expr("sum(n * returned / total) AS expected_returning"),
        F.expr(f"try_divide({concordant}, {discordant}) AS odds_ratio"),
        F.when(z_score.isNotNull(), normal_p_value(z_score)).alias("p_value"),
    )
    is_candidate = F.expr(
        f"users > {min_users} AND returning_users > expected_returning"
    )
    return _with_q_values(test_results).withColumn(
        "confirmed", F.coalesce(is_candidate & (F.col("q_value") < alpha), F.lit(False))
    )


def _user_count_aggregates(users_alias: str, returning_alias: str) -> list[Column]:
    return [
        F.expr(f"double(count(*)) AS {users_alias}"),
        F.expr(f"double(sum({REPURCHASE_FLAG})) {returning_alias}"),
    ]


def _with_q_values(test_results: DataFrame) -> DataFrame:
    """Add ``q_value``, the Benjamini-Hochberg adjusted ``p_value``. Expects one row per test."""
    rank = F.count("p_value").over(Window.orderBy("p_value"))
    scaled_p_value = F.try_divide(
        F.col("p_value") * F.count("p_value").over(Window.partitionBy()), rank
    )
    running_min = F.min("q_value").over(Window.orderBy(F.desc_nulls_first("p_value")))
    return test_results.withColumn("q_value", scaled_p_value).withColumn(
        "q_value", running_min
    )
