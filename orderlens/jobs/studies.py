"""The four study jobs. Each writes its result tables to a folder and returns the main one.

Inputs are read several times, so pass materialized models.
"""

import logging

from pyspark.sql import DataFrame

from orderlens.frames import combine_summaries
from orderlens.functions import rules
from orderlens.operators import bad_reviews, categories, delivery, retention, sellers
from orderlens.operators.stats.descriptive import numeric_profile
from orderlens.session import run_concurrently
from orderlens.sources.scratch import releasing_scratch
from orderlens.sources.tables import Namespace, require_non_empty

logger = logging.getLogger(__name__)

PROFILED_ORDER_COLUMNS = ("delay_days", "review_score", "has_review", "gmv")

# The columns of the order model that the delivery study reads.
DELIVERY_STUDY_COLUMNS = (
    *PROFILED_ORDER_COLUMNS,
    "delivery_status",
    "items_cnt",
    "freight_value",
    "payment_method",
)

_MEDIAN_COLUMNS = {
    rules.ON_TIME: "median_on_time",
    rules.LATE_SMALL: "median_late_small",
    rules.LATE_SEVERE: "median_late_severe",
}


@releasing_scratch()
def delivery_study(obt: DataFrame, output_dir: str) -> DataFrame:
    """Analyze how delays affect review scores and return one row of in-sample headline metrics.

    Writes the order profile, the correlations, the scores by delay class, and the bad-review
    model with its terms, classification report and ROC curve. Fails if the model cannot be fit.
    """
    require_non_empty(obt, "The order model")
    spark = obt.sparkSession
    out = Namespace(spark, output_dir)

    def fit_and_evaluate_model() -> list[DataFrame]:
        training_df = bad_reviews.build_training_set(obt)
        model = bad_reviews.BadReviewModel.fit(training_df)
        scores = model.score(training_df, in_sample=True)
        return run_concurrently(
            spark,
            lambda: out.write("model_summary", model.logit.summary(spark)),
            lambda: out.write("model_terms", model.terms(spark)),
            lambda: out.write(
                "classification_report", bad_reviews.classification_report(scores)
            ),
            lambda: out.write("roc_curve", bad_reviews.roc_curve(scores)),
        )

    (summary, terms, report, roc_curve), correlation, scores_by_status, _ = (
        run_concurrently(
            spark,
            fit_and_evaluate_model,
            lambda: out.write(
                "delay_score_correlation", delivery.delay_score_correlation(obt)
            ),
            lambda: out.write("fulfillment_cliff", delivery.fulfillment_cliff(obt)),
            lambda: out.write(
                "numeric_profile", numeric_profile(obt, PROFILED_ORDER_COLUMNS)
            ),
        )
    )
    medians = scores_by_status.selectExpr(
        *(
            f"max(median_score) FILTER (WHERE delivery_status = '{status}') AS {name}"
            for status, name in _MEDIAN_COLUMNS.items()
        )
    )
    headline = combine_summaries(
        correlation.drop("pair_count"),
        medians,
        summary.select("model_rows"),
        terms.filter("term = 'delay_days'").selectExpr(
            "odds_ratio AS delay_odds_ratio"
        ),
        summary.select("log_likelihood", "null_log_likelihood", "pseudo_r2"),
        roc_curve.filter("point_no = 0").select("auc"),
        report.filter("class_name = 'macro avg'").select("accuracy"),
    )
    return out.write("headline", headline)


@releasing_scratch()
def repurchase_study(users: DataFrame, output_dir: str) -> DataFrame:
    """Analyze the repurchase rate and the effect of delays; return one row of headline metrics.

    Writes the user profile, an LTV sample, per-state t-tests and top-state confidence intervals.
    """
    require_non_empty(users, "The user model")
    out = Namespace(users.sparkSession, output_dir)
    headline, *_ = run_concurrently(
        users.sparkSession,
        lambda: out.write("headline", retention.repurchase_diagnosis(users)),
        lambda: out.write("numeric_profile", numeric_profile(users)),
        lambda: out.write("ltv_sample", retention.ltv_sample(users)),
        lambda: out.write("state_delay_t_tests", retention.state_delay_t_tests(users)),
        lambda: out.write("top_state_delay_ci", retention.top_state_delay_ci(users)),
    )
    return headline


def category_study(users: DataFrame, bridge: DataFrame, output_dir: str) -> DataFrame:
    """Analyze repurchase by first-order category and return the screened categories.

    Also writes the repurchase rates and the top categories among returning users. Logs a warning
    if the sample of returning users is too small for reliable screening.
    """
    out = Namespace(users.sparkSession, output_dir)
    eligible = categories.eligible_user_categories(bridge, users)
    rates = out.write(
        "category_repurchase_rates", categories.category_repurchase_rates(eligible)
    )

    def write_top_categories() -> None:
        top = out.write(
            "top_repurchaser_categories", categories.top_repurchaser_categories(rates)
        )
        top_row = top.filter("category_rank = 1").first()
        if not top_row.sample_sufficient:
            logger.warning(
                "The commonest category, %s, has only %d returning users: the screen is unreliable",
                top_row.category,
                top_row.returning_users,
            )

    screened_categories, _ = run_concurrently(
        users.sparkSession,
        lambda: out.write(
            "hook_category_screen", categories.hook_category_screen(rates, users)
        ),
        write_top_categories,
    )
    return screened_categories


@releasing_scratch()
def seller_study(
    obt: DataFrame, items: DataFrame, raw_sellers: DataFrame, output_dir: str
) -> DataFrame:
    """Analyze seller SLA performance and return the active sellers with their segments.

    Also writes statistics for all sellers, the segment summary, the review queue, the breach
    concentration and exposure, and the profit scenarios.
    """
    out = Namespace(obt.sparkSession, output_dir)
    audit = sellers.seller_sla_audit(items, obt)
    stats = out.write("seller_stats", sellers.seller_stats(audit, raw_sellers))
    segments = out.write(
        "seller_segments", sellers.seller_segments(sellers.seller_peer_gap(stats))
    )
    run_concurrently(
        obt.sparkSession,
        lambda: out.write("segment_summary", sellers.segment_summary(segments)),
        lambda: out.write("review_queue", sellers.seller_review_queue(segments)),
        lambda: out.write(
            "breach_concentration", sellers.breach_concentration(segments)
        ),
        lambda: out.write("profit_sensitivity", sellers.profit_sensitivity(segments)),
    )
    return segments
