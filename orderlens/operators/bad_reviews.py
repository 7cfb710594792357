"""Bad-review risk model: predict low review scores from delay, basket and payment method."""

import json
import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.frames import create_local_dataframe
from orderlens.functions import rules
from orderlens.functions.times import date_of
from orderlens.operators.delivery import rated_deliveries
from orderlens.operators.stats import evaluation
from orderlens.operators.stats.features import (
    Scaling,
    factor_levels,
    indicator_array,
    standardize,
)
from orderlens.operators.stats.logistic import (
    LogitModel,
    logit_fit,
    logit_score,
    odds_ratios,
)
from orderlens.sources.filesystem import success_marker_writer

logger = logging.getLogger(__name__)

LABEL = "bad_review"
NUMERIC_FEATURES = ("delay_days", "gmv", "items_cnt", "freight_value")
CATEGORICAL_FEATURE = "payment_method"
CLASS_NAMES = ("Not Bad", "Bad Review")

_FEATURES = {f"z_{name}": name for name in NUMERIC_FEATURES}


def build_training_set(
    obt: DataFrame, *extra_cols: str, max_bad_score: int = rules.MAX_BAD_SCORE
) -> DataFrame:
    """Return rated deliveries with their label, raw features and ``extra_cols``."""
    label = rules.bad_review(max_bad_score).alias(LABEL)
    numeric_cols = (F.expr(f"double({name}) AS {name}") for name in NUMERIC_FEATURES)
    return rated_deliveries(obt).select(
        *extra_cols, label, *numeric_cols, CATEGORICAL_FEATURE
    )


def bad_review_features(training: DataFrame) -> DataFrame:
    """Build a design matrix of z-scores and dummy variables, omitting the baseline level.

    Runs Spark jobs; pass materialized ``build_training_set`` output that includes ``order_id``.
    """
    indicators = indicator_array(
        CATEGORICAL_FEATURE, factor_levels(training, CATEGORICAL_FEATURE)[1:]
    )
    return standardize(training, NUMERIC_FEATURES).select(
        "order_id",
        LABEL,
        *_FEATURES,
        CATEGORICAL_FEATURE,
        indicators.alias("payment_indicators"),
    )


@dataclass(frozen=True)
class BadReviewModel:
    """A logistic regression model and the feature scaling fitted on its training data."""

    scaling: Scaling
    logit: LogitModel

    @classmethod
    def fit(cls, training: DataFrame) -> "BadReviewModel":
        """Fit the model on materialized ``build_training_set`` output.

        Raises ``FitError`` if there is no unique finite solution.
        """
        scaling = Scaling.fit(training, NUMERIC_FEATURES)
        logit = logit_fit(
            scaling.apply(training), LABEL, list(_FEATURES), CATEGORICAL_FEATURE
        )
        logger.info("The bad-review model converged in %d iterations", logit.iterations)
        if logit.left_out:
            names = ", ".join(sorted(logit.left_out))
            logger.warning(
                "Payment methods left out because all share one label: %s", names
            )
        return cls(scaling, logit)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BadReviewModel":
        """Load a model written by ``save``."""
        params = json.loads(spark.read.text(path).first().value)
        return cls(Scaling(**params["scaling"]), LogitModel(**params["logit"]))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the coefficients, scaling and payment levels as one line of JSON."""
        model_df = create_local_dataframe(
            spark, [[json.dumps(asdict(self))]], "value string"
        )
        success_marker_writer(model_df).mode("overwrite").text(path)

    def score(
        self, obt: DataFrame, threshold: float = 0.5, in_sample: bool = False
    ) -> DataFrame:
        """Add ``probability`` and ``predicted`` columns for each order; see ``logit_score``."""
        return logit_score(self.scaling.apply(obt), self.logit, threshold, in_sample)

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return each term's coefficient, significance and odds ratio with its 95% CI."""
        coefficients = self.logit.coefficients(spark, _FEATURES)
        return odds_ratios(coefficients).withColumnRenamed("level", "payment_level")


def classification_report(scores: DataFrame) -> DataFrame:
    """Compute precision, recall, F1 and accuracy for scored orders."""
    return evaluation.classification_report(scores, LABEL, "predicted", CLASS_NAMES)


def roc_curve(scores: DataFrame) -> DataFrame:
    """Compute the full ROC curve and exact AUC for scored orders."""
    return evaluation.roc_curve(scores, LABEL, "probability")


def threshold_sweep(scores: DataFrame) -> DataFrame:
    """Compute bad-review precision and recall at alert thresholds in 1% steps."""
    sweep = evaluation.threshold_sweep(scores, LABEL, "probability")
    return sweep.withColumnRenamed("positives", "bad_orders")


def evaluate_holdout(training: DataFrame, test_days: int = 90) -> DataFrame:
    """Fit on all but the last ``test_days`` of purchases, and evaluate the train and test splits.

    Runs Spark jobs; pass materialized ``build_training_set`` output that includes ``purchase_ts``.
    """
    purchase_day = F.unix_date(date_of("purchase_ts"))
    (last_day,) = training.agg(F.max(purchase_day)).first()
    is_test = F.lit(last_day) - purchase_day < test_days
    model = BadReviewModel.fit(training.filter(~is_test))
    scores = model.score(training).withColumn(
        "split_name", F.when(is_test, "test").otherwise("train")
    )
    metrics = evaluation.forecast_quality(scores, LABEL, "probability", ["split_name"])
    return metrics.withColumnsRenamed({"n": "orders", "observed_rate": "bad_rate"})
