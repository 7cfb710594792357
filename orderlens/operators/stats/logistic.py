"""Unpenalised logistic regression with standard errors, on numeric features and up to one factor.

Each Newton iteration is one grouped aggregation that returns a few sums per factor level. The
factor is never one-hot encoded, so the cost per row doesn't grow with its cardinality. MLlib's
solvers return coefficients even when the likelihood has no maximum; this one raises ``FitError``.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.frames import collect_bounded, create_local_dataframe, with_lookup_column
from orderlens.functions.distributions import normal_p_value
from orderlens.functions.measures import flag
from orderlens.operators.stats.features import MAX_LEVELS, level_name

INTERCEPT = "const"

_STEP_TOLERANCE = 1e-7
_COLLINEARITY_TOLERANCE = 1e-10
# A feature separates the labels if its weighted spread falls to this fraction of its initial value.
_MIN_VARIANCE = 1e-12
# Clip intercept steps, since Newton's method overshoots beyond roughly this distance in log-odds.
_MAX_LEVEL_STEP = 2.0
_NO_UNIQUE_FIT_MESSAGE = "A feature is constant, repeats others or separates the labels"


class FitError(RuntimeError):
    """Raised when there is no unique finite solution or the solver does not converge."""


@dataclass(frozen=True)
class LogitModel:
    """A fitted logistic model: the log-odds are the level's intercept plus slopes times features.

    The first level in byte order is the baseline. ``level_errors`` holds the standard error of
    the baseline's intercept, and of every other level's contrast with it. ``left_out`` maps
    each single-class level, which has no finite intercept, to its label. The row count and
    likelihoods cover all rows, including those of excluded levels.
    """

    factor: str | None
    slopes: dict[str, float]
    slope_errors: dict[str, float]
    intercepts: dict[str, float]
    level_errors: dict[str, float]
    left_out: dict[str, int]
    rows: int
    log_likelihood: float
    null_log_likelihood: float
    iterations: int

    @property
    def baseline(self) -> str:
        """The reference level for contrasts."""
        return min(self.intercepts)

    @property
    def pseudo_r2(self) -> float:
        """McFadden's pseudo R-squared."""
        return 1 - self.log_likelihood / self.null_log_likelihood

    def coefficients(
        self, spark: SparkSession, display_names: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Return one row per term with its Wald test. ``display_names`` renames features."""
        baseline = self.baseline
        rows = [(INTERCEPT, "", self.intercepts[baseline], self.level_errors[baseline])]
        for feature, slope in self.slopes.items():
            term = (display_names or {}).get(feature, feature)
            rows.append((term, "", slope, self.slope_errors[feature]))
        for level in sorted(self.intercepts)[1:]:
            contrast = self.intercepts[level] - self.intercepts[baseline]
            rows.append(
                (
                    level_name(self.factor, level),
                    level,
                    contrast,
                    self.level_errors[level],
                )
            )
        schema = "term string, level string, coefficient double, std_error double"
        return (
            create_local_dataframe(spark, rows, schema)
            .withColumn("z_value", F.expr("coefficient / std_error"))
            .withColumn("p_value", normal_p_value(F.col("z_value")))
        )

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return one row with the row count, fit statistics, iterations and excluded levels."""
        metrics = (
            self.rows,
            self.log_likelihood,
            self.null_log_likelihood,
            self.pseudo_r2,
        )
        return create_local_dataframe(
            spark,
            [(*metrics, self.iterations, sorted(self.left_out))],
            "model_rows bigint, log_likelihood double, null_log_likelihood double, "
            "pseudo_r2 double, iterations int, left_out_levels array<string>",
        )


def logit_fit(
    df: DataFrame,
    label_col: str,
    features: Sequence[str],
    factor: str | None = None,
    max_iter: int = 1000,
) -> LogitModel:
    """Fit a 0/1 ``label_col`` by maximum likelihood on rows without nulls, or raise ``FitError``.

    The input is scanned once per iteration, about six times in total, so materialize it first.
    """
    design_df = df.select(
        _level(factor).alias("level"),
        F.col(label_col).cast("int").alias("y"),
        *(F.expr(f"double(`{name}`) AS x{i}") for i, name in enumerate(features, 1)),
    ).dropna()
    likelihood = _Likelihood(design_df)
    sums_at_zero = likelihood.at_zero()
    counts = {level: sums.label_counts for level, sums in sums_at_zero.items()}
    # Put the most frequent levels first, since the per-row lookup searches them in order.
    levels = sorted(
        (lv for lv in counts if all(counts[lv])), key=lambda lv: -sum(counts[lv])
    )
    if not levels:
        raise FitError("No level has both labels")
    if np.all([sums_at_zero[level].splits for level in levels], axis=0).any():
        raise FitError(_NO_UNIQUE_FIT_MESSAGE)
    initial_params = np.zeros((len(levels), 1 + len(features)))
    initial_params[:, 0] = [
        math.log(counts[level][1] / counts[level][0]) for level in levels
    ]

    optimum, curvature, iterations = _maximise(
        lambda params, origin: _Curvature(
            likelihood.at(levels, params, origin), origin
        ),
        initial_params,
        _Curvature(
            [sums_at_zero[level].moved_to_own_rate() for level in levels],
            initial_params[0, 1:],
        ),
        max_iter,
    )

    label_totals = [sum(class_counts) for class_counts in zip(*counts.values())]
    row_count = sum(label_totals)
    return LogitModel(
        factor=factor,
        slopes=dict(zip(features, optimum[0, 1:].tolist())),
        slope_errors=dict(zip(features, curvature.slope_errors().tolist())),
        intercepts=dict(zip(levels, optimum[:, 0].tolist())),
        level_errors=dict(
            zip(levels, curvature.level_errors(levels.index(min(levels))).tolist())
        ),
        left_out={
            level: int(pair[1] > 0) for level, pair in counts.items() if not all(pair)
        },
        rows=row_count,
        log_likelihood=curvature.log_likelihood,
        null_log_likelihood=sum(n * math.log(n / row_count) for n in label_totals),
        iterations=iterations,
    )


def logit_score(
    df: DataFrame, model: LogitModel, threshold: float = 0.5, in_sample: bool = False
) -> DataFrame:
    """Add ``probability`` and ``predicted``, which is 1 if the probability exceeds ``threshold``.

    Levels without an intercept fall back to the baseline. When scoring the training data, set
    ``in_sample`` to give each excluded level its only observed label, the limit of its fit.
    """
    intercepts = model.intercepts
    if in_sample:
        infinite_intercepts = {
            lv: math.inf if label else -math.inf for lv, label in model.left_out.items()
        }
        intercepts = intercepts | infinite_intercepts
    intercept = F.coalesce("_intercept", F.lit(model.intercepts[model.baseline]))
    log_odds = sum(
        (F.col(name) * slope for name, slope in model.slopes.items()), intercept
    )
    return (
        with_lookup_column(df, "_intercept", intercepts, "double", _level(model.factor))
        .withColumn("probability", 1 / (1 + F.exp(-log_odds)))
        .withColumn("predicted", flag(F.col("probability") > threshold))
        .drop("_intercept")
    )


def odds_ratios(
    coefficients_df: DataFrame, confidence_level: float = 0.95
) -> DataFrame:
    """Add each term's odds ratio and Wald confidence interval, sorted by descending odds ratio."""
    margin = F.col("std_error") * NormalDist().inv_cdf((1 + confidence_level) / 2)
    coefficient = F.col("coefficient")
    return coefficients_df.withColumns(
        {
            "odds_ratio": F.exp(coefficient),
            "ci_low": F.exp(coefficient - margin),
            "ci_high": F.exp(coefficient + margin),
        }
    ).orderBy(F.desc("odds_ratio"))


def _level(factor: str | None) -> Column:
    return F.lit("") if factor is None else F.col(factor)


class _LevelSums(NamedTuple):
    """One level's log-likelihood, gradient and negative Hessian, ordered intercept then slopes.

    The first scan also computes ``splits``: for each feature and label, whether all rows with that
    label lie at or above all others. Newton's method would need dozens of scans to detect this
    separation.
    """

    fit: float
    score: np.ndarray
    information: np.ndarray
    label_counts: tuple[int, int]
    splits: list[bool]

    def moved_to_own_rate(self) -> "_LevelSums":
        """Convert sums at zero coefficients (probability 0.5) to sums at the level's positive rate.

        With all slopes at 0, row weights are uniform at both points, so no extra scan is needed.
        """
        negatives, positives = self.label_counts
        rate = positives / (negatives + positives)
        moments = 4 * self.information
        return self._replace(
            fit=positives * math.log(rate) + negatives * math.log1p(-rate),
            score=self.score + (0.5 - rate) * moments[0],
            information=rate * (1 - rate) * moments,
        )


class _Curvature:
    """Local quadratic approximation of the log-likelihood, with level intercepts eliminated.

    The sums use features centred on ``origin``, which tracks the rows with uncertain predictions.
    Otherwise their spread would be lost to floating-point error when an outlier compresses their
    z-scores into a narrow range.
    """

    def __init__(self, level_sums: Sequence[_LevelSums], origin: np.ndarray):
        log_likelihoods, score, information = map(
            np.array, zip(*(sums[:3] for sums in level_sums))
        )
        self.log_likelihood = float(log_likelihoods.sum())
        self.level_weight = np.maximum(information[:, 0, 0], np.finfo(float).eps ** 4)
        self.level_score = score[:, 0]
        offsets = information[:, 0, 1:] / self.level_weight[:, None]
        self.level_centre = origin + offsets
        self.centre = origin + np.average(offsets, axis=0, weights=self.level_weight)
        moments = information[:, 1:, 1:].sum(axis=0)
        self.spread = np.sqrt(moments.diagonal())
        self.slope_information = moments - information[:, 0, 1:].T @ offsets
        self.slope_score = score[:, 1:].sum(axis=0) - offsets.T @ self.level_score

    def determines_slopes(self, initial_spread: np.ndarray) -> bool:
        """Return False if features are collinear or a slope has diverged due to separation."""
        if (self.spread <= _MIN_VARIANCE * initial_spread).any():
            return False
        eigenvalues = np.linalg.eigvalsh(
            self.slope_information / np.outer(self.spread, self.spread)
        )
        return bool((eigenvalues > _COLLINEARITY_TOLERANCE).all())

    def newton_step(self, params: np.ndarray) -> tuple[np.ndarray, float]:
        """Return the Newton update for each level's intercept and slopes, and its relative size."""
        slope_step = self._slope_covariance() @ self.slope_score
        level_step = np.clip(
            self.level_score / self.level_weight, -_MAX_LEVEL_STEP, _MAX_LEVEL_STEP
        )
        step = np.column_stack(
            [
                level_step - self.level_centre @ slope_step,
                np.tile(slope_step, (len(level_step), 1)),
            ]
        )
        return (
            step,
            np.abs(
                [*level_step, *slope_step / np.maximum(np.abs(params[0, 1:]), 1)]
            ).max(),
        )

    def slope_errors(self) -> np.ndarray:
        """Return the standard errors of the slopes."""
        return np.sqrt(self._slope_covariance().diagonal())

    def level_errors(self, baseline_index: int) -> np.ndarray:
        """Return the standard errors of the baseline intercept and the other levels' contrasts."""
        is_contrast = np.arange(len(self.level_weight)) != baseline_index
        offset = self.level_centre - np.outer(
            is_contrast, self.level_centre[baseline_index]
        )
        slope_variance = (offset @ self._slope_covariance() * offset).sum(axis=1)
        level_variance = (
            1 / self.level_weight + is_contrast / self.level_weight[baseline_index]
        )
        return np.sqrt(level_variance + slope_variance)

    def _slope_covariance(self) -> np.ndarray:
        scale = np.outer(self.spread, self.spread)
        return np.linalg.inv(self.slope_information / scale) / scale


class _Likelihood:
    """Computes per-level sums in one Spark job from a DataFrame of ``level``, ``y`` and features."""

    def __init__(self, design_df: DataFrame):
        self._design = design_df
        features = design_df.columns[2:]
        indexed_features = enumerate(features, start=1 + len(features))
        self._centred = [
            f"{x} - coalesce(point[{i}], 0D) AS centred_{x}"
            for i, x in indexed_features
        ]
        self._terms = ["1D", *(f"centred_{x}" for x in features)]
        self._splits = [
            f"min(if(y = {label}, {x}, NULL)) >= max(if(y = {label}, NULL, {x}))"
            for x in features
            for label in (0, 1)
        ]
        self._upper = np.triu_indices(len(self._terms))

    def at_zero(self) -> dict[str, _LevelSums]:
        return self._sums({}, self._splits)

    def at(
        self, levels: list[str], params: np.ndarray, origin: np.ndarray
    ) -> list[_LevelSums]:
        """Evaluate the sums at ``params``, which has one row of intercept and slopes per level."""
        centred_params = (
            [intercept + np.dot(slopes, origin), *slopes, *origin]
            for intercept, *slopes in params
        )
        sums = self._sums(dict(zip(levels, centred_params)))
        return [sums[level] for level in levels]

    def _sums(
        self,
        coefficients: dict[str, list[float]],
        separation_checks: Sequence[str] = (),
    ) -> dict[str, _LevelSums]:
        terms = self._terms
        log_odds_sql = " + ".join(
            f"point[{i}] * {term}" for i, term in enumerate(terms)
        )
        gradient_sql = ", ".join(f"sum(residual * {term})" for term in terms)
        information_sql = ", ".join(
            f"sum(weight * {terms[i]} * {terms[j]})" for i, j in zip(*self._upper)
        )
        df = with_lookup_column(
            self._design, "point", coefficients, "array<double>", F.col("level")
        )
        # Use the log-odds of the observed label to avoid overflow and catastrophic cancellation.
        df = df.selectExpr(
            "*",
            *self._centred,
            f"(2 * y - 1) * coalesce({log_odds_sql}, 0D) AS margin",
            "exp(-abs(margin)) AS odds",
            "(2 * y - 1) * if(margin > 0, odds, 1D) / (1 + odds) AS residual",
            "odds / ((1 + odds) * (1 + odds)) AS weight",
        )
        level_sums_df = df.groupBy("level").agg(
            F.expr("sum(least(margin, 0D) - log1p(odds))"),
            F.expr(f"array({gradient_sql})"),
            F.expr(f"array({information_sql})"),
            F.expr("struct(count_if(y = 0), count_if(y = 1))"),
            F.expr(f"array({', '.join(separation_checks)})"),
        )
        rows = collect_bounded(level_sums_df, MAX_LEVELS, "levels")
        return {
            level: _LevelSums(
                log_likelihood,
                np.array(gradient),
                self._symmetric(upper),
                tuple(n),
                separation_flags,
            )
            for level, log_likelihood, gradient, upper, n, separation_flags in rows
        }

    def _symmetric(self, upper: list[float]) -> np.ndarray:
        matrix = np.zeros((len(self._terms), len(self._terms)))
        matrix[self._upper] = matrix.T[self._upper] = upper
        return matrix


def _maximise(
    likelihood: Callable[[np.ndarray, np.ndarray], _Curvature],
    params: np.ndarray,
    current: _Curvature,
    max_iter: int,
) -> tuple[np.ndarray, _Curvature, int]:
    """Run Newton's method from ``params``, halving any step that would lower the likelihood."""
    initial_spread = current.spread
    step_size = 1.0
    for iteration in range(1, max_iter + 1):
        if not current.determines_slopes(initial_spread):
            raise FitError(_NO_UNIQUE_FIT_MESSAGE)
        step, relative_change = current.newton_step(params)
        if relative_change < _STEP_TOLERANCE:
            return params + step, current, iteration
        candidate = likelihood(params + step_size * step, current.centre)
        if candidate.log_likelihood >= current.log_likelihood * (1 + 1e-10):
            params = params + step_size * step
            current = candidate
            step_size = 1.0
        else:
            step_size /= 2
    raise FitError(f"The fit did not converge within {max_iter} iterations")
