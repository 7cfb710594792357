"""Queries for training and evaluating the bad-review risk model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import rules
from orderlens.functions.measures import flag
from orderlens.operators import bad_reviews
from orderlens.operators.bad_reviews import (
    CATEGORICAL_FEATURE,
    LABEL,
    NUMERIC_FEATURES,
    BadReviewModel,
    build_training_set,
)
from orderlens.operators.delivery import rated_deliveries
from orderlens.operators.stats import evaluation, features
from orderlens.operators.stats.logistic import INTERCEPT
from orderlens.plans.marketplace import Marketplace
from orderlens.sources.scratch import materialize


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four numeric features and their z-scores for each rated order."""
    training = build_training_set(_orders(spark, data_dir), "order_id")
    return features.standardize(
        materialize(training.select("order_id", *NUMERIC_FEATURES)), NUMERIC_FEATURES
    )


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each rated order's payment mix, dropping the first category."""
    training = build_training_set(_orders(spark, data_dir), "order_id")
    return features.one_hot(
        materialize(training.select("order_id", CATEGORICAL_FEATURE)),
        CATEGORICAL_FEATURE,
    )


def bad_review_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training set with its label, standardized features and payment indicators."""
    return bad_reviews.bad_review_features(
        _load_training_set(spark, data_dir, "order_id")
    )


def bad_review_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model and return each term's coefficient, significance and odds ratio."""
    return BadReviewModel.fit(_load_training_set(spark, data_dir)).terms(spark)


def logit_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fit summary: row count, likelihoods, iterations and excluded payment methods."""
    return BadReviewModel.fit(_load_training_set(spark, data_dir)).logit.summary(spark)


def odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each risk factor's odds ratio, strongest first, excluding the intercept."""
    factors = bad_review_logit(spark, data_dir).filter(f"term <> '{INTERCEPT}'")
    return factors.select("term", "odds_ratio", "ci_low", "ci_high")


def bad_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated order's fitted bad-review probability, flagging those above 0.5."""
    scores = _scores(spark, data_dir, "order_id")
    return scores.select("order_id", LABEL, "probability", "predicted")


def logit_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the bad-review probability for delivered orders that have no review."""
    columns = (
        "order_id",
        "review_score",
        "has_review",
        CATEGORICAL_FEATURE,
        *NUMERIC_FEATURES,
    )
    obt = materialize(_orders(spark, data_dir).select(*columns))
    unreviewed = obt.filter("has_review = 0 AND delay_days IS NOT NULL")
    scores = BadReviewModel.fit(build_training_set(obt)).score(unreviewed)
    return scores.select("order_id", "probability", "predicted")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's exact in-sample ROC AUC."""
    return evaluation.roc_auc(_scores(spark, data_dir), LABEL, "probability")


def bad_review_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's full ROC curve, with one point per distinct score."""
    return bad_reviews.roc_curve(_scores(spark, data_dir))


def bad_review_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the model's precision, recall, F1 and accuracy at a threshold of 0.5."""
    return bad_reviews.classification_report(_scores(spark, data_dir))


def bad_review_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the precision-recall trade-off across alert thresholds in steps of 0.01."""
    return bad_reviews.threshold_sweep(_scores(spark, data_dir))


def bad_review_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out the last 90 days of orders and evaluate on both the training and holdout sets."""
    dated_orders = _orders(spark, data_dir).filter("purchase_ts IS NOT NULL")
    return bad_reviews.evaluate_holdout(
        materialize(build_training_set(dated_orders, "purchase_ts"))
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline ROC curve, using delivery delay as the only predictor."""
    return evaluation.roc_curve(_labelled_delays(spark, data_dir), LABEL, "delay_days")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report metrics for a baseline classifier that predicts a bad review for every late order."""
    is_late = flag(F.col("delay_days") > 0)
    predictions = _labelled_delays(spark, data_dir).withColumn("predicted", is_late)
    return bad_reviews.classification_report(predictions)


def _labelled_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    rated_orders = rated_deliveries(Marketplace(spark, data_dir).order_experience)
    return rated_orders.withColumn(LABEL, rules.bad_review())


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return Marketplace(spark, data_dir).orders_with("items", "payments", "reviews")


def _load_training_set(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    return materialize(build_training_set(_orders(spark, data_dir), *keep))


def _scores(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    training = _load_training_set(spark, data_dir, *keep)
    return BadReviewModel.fit(training).score(training, in_sample=True)
