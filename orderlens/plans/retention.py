"""Query plans for repurchase, cohort retention and lifetime value (LTV)."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.jobs import studies
from orderlens.operators import retention, users
from orderlens.plans.marketplace import Marketplace
from orderlens.sources.scratch import materialize, scratch_folder


def repurchase_diagnosis(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the full repurchase study, write its outputs and return its summary metrics."""
    metrics = materialize(Marketplace(spark, data_dir).user_metrics)
    return studies.repurchase_study(metrics, target or scratch_folder(spark))


def repurchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 90-day repurchase rate among users observed for at least 90 days."""
    windows = users.repurchase_window(Marketplace(spark, data_dir).purchases)
    return retention.repurchase_rate(windows)


def ltv_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean user value in the first 90 days with mean lifetime value."""
    return retention.ltv_comparison(Marketplace(spark, data_dir).user_metrics)


def ltv_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 20,000 users with their 90-day and lifetime value."""
    ltv_df = users.ltv_windows(
        Marketplace(spark, data_dir).order_history, horizons=[90]
    )
    return retention.ltv_sample(materialize(ltv_df))


def welch_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the delivery delays of churned and returning users with Welch's t-test."""
    return retention.delay_t_test(Marketplace(spark, data_dir).user_delays)


def state_delay_t_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the delay t-test of churned vs. returning users for each state."""
    return retention.state_delay_t_tests(Marketplace(spark, data_dir).user_delays)


def stratified_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the delay t-test of churned vs. returning users for each monthly cohort."""
    return retention.cohort_delay_t_tests(Marketplace(spark, data_dir).user_delays)


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three states with the most eligible users."""
    return retention.top_states(Marketplace(spark, data_dir).user_delays)


def top_state_delay_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean delay with bootstrap CIs for returning and churned users in the top states."""
    return retention.top_state_delay_ci(
        materialize(Marketplace(spark, data_dir).user_delays)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each monthly cohort's active buyers and cumulative value per subsequent month."""
    obt = Marketplace(spark, data_dir).orders_with("customers", "payments")
    return retention.cohort_retention(obt)


def repurchase_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative repurchase rate by days since the first order."""
    return retention.repurchase_survival(Marketplace(spark, data_dir).purchases)


def first_experience_repurchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down 90-day repurchase by the first order's delay class, review and voucher use."""
    obt = Marketplace(spark, data_dir).orders_with("customers", "payments", "reviews")
    return retention.first_experience_repurchase(obt)


def repurchase_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress repurchase on first-order delay, controlling for basket, freight and voucher use."""
    obt = Marketplace(spark, data_dir).orders_with("customers", "items", "payments")
    return retention.repurchase_logit(obt)


def rfm_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise users and spend per recency, frequency and monetary (RFM) segment."""
    return retention.rfm_segment_summary(
        users.user_rfm(_load_rfm_measures(spark, data_dir))
    )


def approx_value_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user's spend and lifetime values to approximate quintiles."""
    metrics = Marketplace(spark, data_dir).user_metrics
    amounts = materialize(metrics.select("user_id", *users.AMOUNT_SCORES.values()))
    return retention.approx_value_tiles(amounts)


def user_value_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by recency, frequency and monetary value."""
    return retention.user_value_clusters(_load_rfm_measures(spark, data_dir))


def _load_rfm_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    summary = users.user_order_summary(Marketplace(spark, data_dir).order_history)
    return materialize(
        summary.select("user_id", "last_order_date", "frequency", "monetary")
    )
