"""Exact binary classification metrics, without score binning or pairwise row comparisons."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.frames import create_local_dataframe, union_by_name
from orderlens.functions.measures import ratio_or_zero
from orderlens.operators.ranking import running_totals

_SCORE_NAMES = ("precision_score", "recall_score", "f1_score")


def roc_auc(
    df: DataFrame, label_col: str, score_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ROC AUC per group, giving tied scores half credit. Triggers Spark jobs."""
    return (
        _counts_by_threshold(df, label_col, score_col, keys)
        .groupBy(*keys)
        .agg(_auc_expression().alias("auc"))
    )


def roc_curve(df: DataFrame, label_col: str, score_col: str) -> DataFrame:
    """Return the origin and one ROC point per distinct score, with the AUC on every row.

    Triggers Spark jobs.
    """
    thresholds_df = _counts_by_threshold(df, label_col, score_col)
    points_df = thresholds_df.selectExpr(
        "points_so_far AS point_no",
        "threshold",
        "try_divide(negatives_so_far, negatives_total) AS fpr",
        "try_divide(positives_so_far, positives_total) AS tpr",
    )
    origin_df = create_local_dataframe(
        df.sparkSession, [(0, 0.0, 0.0)], "point_no bigint, fpr double, tpr double"
    )
    return union_by_name([points_df, origin_df]).withColumn(
        "auc", thresholds_df.agg(_auc_expression()).scalar()
    )


def forecast_quality(
    df: DataFrame, label_col: str, probability_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, ``observed_rate``, mean probability, Brier score and AUC per group."""
    n = "sum(positives + negatives)"
    squared_error = (
        "sum(positives * pow(1 - threshold, 2) + negatives * pow(threshold, 2))"
    )
    return (
        _counts_by_threshold(df, label_col, probability_col, keys)
        .groupBy(*keys)
        .agg(
            F.expr(f"coalesce({n}, 0) AS n"),
            F.expr(f"sum(positives) / {n} AS observed_rate"),
            F.expr(
                f"sum((positives + negatives) * threshold) / {n} AS mean_probability"
            ),
            F.expr(f"{squared_error} / {n} AS brier_score"),
            _auc_expression().alias("auc"),
        )
    )


def classification_report(
    df: DataFrame,
    label_col: str,
    prediction_col: str,
    class_names: Sequence[str] = ("0", "1"),
) -> DataFrame:
    """Compute precision, recall, F1 and support per class, plus macro and weighted averages."""
    true_positive_exprs = [
        f"count_if(`{label_col}` = {c} AND `{prediction_col}` = {c})" for c in (0, 1)
    ]
    class_counts_df = df.agg(
        F.array(
            *(
                F.struct(
                    F.lit(name).alias("name"),
                    F.expr(f"count_if(`{label_col}` = {c}) AS support"),
                    F.expr(f"count_if(`{prediction_col}` = {c}) AS flagged"),
                    F.expr(f"{true_positive_exprs[c]} AS hits"),
                )
                for c, name in enumerate(class_names)
            )
        ).alias("classes"),
        ratio_or_zero(F.expr(" + ".join(true_positive_exprs)), F.count("*")).alias(
            "accuracy"
        ),
    ).selectExpr("inline(classes)", "accuracy")
    # Expand each class into three weighted rows: one for the class and one for each average.
    stacked_df = class_counts_df.withColumns(
        _scores("hits", "flagged", "support")
    ).selectExpr(
        "*",
        "stack(3, name, 1L, 'macro avg', 1L, 'weighted avg', support) AS (class_name, weight)",
    )
    return stacked_df.groupBy("class_name").agg(
        *(
            ratio_or_zero(F.expr(f"sum({name} * weight)"), F.sum("weight")).alias(name)
            for name in _SCORE_NAMES
        ),
        F.sum("support").alias("support"),
        F.max("accuracy").alias("accuracy"),
    )


def threshold_sweep(df: DataFrame, label_col: str, probability_col: str) -> DataFrame:
    """Compute counts, precision, recall and F1 at thresholds of 1%, 2%, ... 99%.

    A row is predicted positive if its probability is strictly above the threshold.
    """
    rounded_pct = f"int(rint(`{probability_col}` * 100))"
    max_exceeded_pct = F.expr(
        f"{rounded_pct} - int(`{probability_col}` <= {rounded_pct} / 100) AS threshold_pct"
    )
    counts_df = df.groupBy(max_exceeded_pct).agg(
        F.count("*").alias("n"), F.sum(label_col).alias("ones")
    )
    thresholds_df = create_local_dataframe(
        df.sparkSession, zip(range(1, 100)), "threshold_pct int"
    )
    cumulative_window = Window.orderBy(F.desc("threshold_pct"))
    return (
        counts_df.join(thresholds_df, "threshold_pct", "full")
        .select(
            "threshold_pct",
            F.sum("ones").over(Window.partitionBy()).alias("positives"),
            F.sum("n").over(cumulative_window).alias("flagged"),
            F.sum("ones").over(cumulative_window).alias("true_positives"),
        )
        .filter("threshold_pct BETWEEN 1 AND 99")
        .fillna(0)
        .withColumns(_scores("true_positives", "flagged", "positives"))
    )


def _scores(
    true_positives: str, predicted_positives: str, actual_positives: str
) -> dict[str, Column]:
    denominators = (
        predicted_positives,
        actual_positives,
        F.expr(f"({predicted_positives} + {actual_positives}) / 2"),
    )
    return {
        name: ratio_or_zero(true_positives, denom)
        for name, denom in zip(_SCORE_NAMES, denominators)
    }


def _counts_by_threshold(
    df: DataFrame, label_col: str, score_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Count each class per distinct score, with running totals in descending score order."""
    counts_df = (
        df.dropna(subset=[label_col, score_col])
        .groupBy(*keys, F.col(score_col).cast("double").alias("threshold"))
        .agg(
            F.expr(f"count_if(`{label_col}` = 1) AS positives"),
            F.expr(f"count_if(`{label_col}` = 0) AS negatives"),
            F.expr("1 AS points"),
        )
    )
    return running_totals(
        counts_df, [F.desc("threshold")], ["positives", "negatives", "points"], keys
    )


def _auc_expression() -> Column:
    u_statistic = "sum(negatives * (positives_so_far - positives / 2))"
    return F.expr(f"try_divide({u_statistic}, double(sum(positives)) * sum(negatives))")
