"""Validate the statistics operators against pandas, NumPy, MLlib and hand-computed values."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Window
from pyspark.sql import functions as F
from pytest import approx

from orderlens.frames import (
    MAX_INLINED_ENTRIES,
    collect_bounded,
    create_local_dataframe,
)
from orderlens.operators import ranking
from orderlens.operators.stats import descriptive, evaluation, features, inference
from orderlens.operators.stats.clustering import kmeans
from orderlens.operators.stats.effects import two_way_effects
from orderlens.operators.stats.logistic import (
    FitError,
    logit_fit,
    logit_score,
    odds_ratios,
)
from tests import brute_force
from tests.support import assert_same_table, to_pandas, collect_by_key

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture(scope="module")
def sample() -> pd.DataFrame:
    """Return skewed data where one group and one x value each cover about a third of the rows."""
    rng = np.random.default_rng(3)
    x = np.where(rng.random(3000) < 1 / 3, 0, rng.normal(size=3000).round(2))
    return pd.DataFrame(
        {
            "id": [f"r{n}" for n in range(3000)],
            "g": rng.choice(["hot", "hot", "a", "b", "c", None], 3000),
            "x": x,
            "y": rng.integers(1, 6, 3000) - (x > 0.5),
            "label": (rng.random(3000) < brute_force.logistic(x - 1)).astype(int),
        }
    )


@pytest.fixture
def rows(spark, sample):
    schema = "id string, g string, x double, y bigint, label int"
    return create_local_dataframe(spark, sample.itertuples(index=False), schema)


def test_running_totals_match_window_sum(rows):
    order_by = [F.desc("x"), "id"]
    window = Window.partitionBy("g")
    expected = rows.withColumns(
        {
            "y_so_far": F.sum("y").over(window.orderBy(order_by)),
            "y_total": F.sum("y").over(window),
        }
    )
    assert_same_table(ranking.running_totals(rows, order_by, ["y"], ["g"]), expected)


@pytest.mark.parametrize(
    ("count", "tiles"), [(0, 5), (1, 5), (3, 5), (104, 5), (2999, 7)]
)
def test_with_ntiles_matches_ntile_regardless_of_tie_count(
    rows, count, tiles, monkeypatch
):
    monkeypatch.setattr(ranking, "MAX_TIES_PER_TASK", 500)
    df = rows.limit(count).replace("r0", None)
    tile = F.ntile(tiles).over(Window.orderBy("x", F.asc_nulls_last("id")))
    assert_same_table(
        ranking.with_ntiles(df, {"t": "x"}, "id", tiles), df.withColumn("t", tile)
    )


def test_describe_matches_pandas(rows, sample):
    actual = (
        to_pandas(descriptive.describe(rows, "x", ["g"]))
        .fillna("null")
        .set_index("g")
        .sort_index()
    )
    expected = sample.fillna("null").groupby("g").x.describe()
    np.testing.assert_allclose(actual, expected, atol=1e-12)


def test_numeric_profile_handles_sparse_constant_and_null_columns(spark):
    values = [(1, 0.1, 7, None, "a"), *[(n, 0.1, None, None, "a") for n in (2, 3, 10)]]
    df = create_local_dataframe(
        spark, values, "spread int, flat double, one int, none int, text string"
    )
    profile = descriptive.numeric_profile(df)
    assert collect_by_key(
        profile, "column_name", "value_count", "std_value", "p50", "p75"
    ) == {
        "spread": (4, approx(4.0824829), 2.5, 4.75),
        "flat": (4, 0.0, 0.1, 0.1),
        "one": (1, None, 7, 7),
        "none": (0, None, None, None),
    }


def test_correlations_match_pandas(rows, sample):
    assert descriptive.pearson(rows, "x", "y").first() == (
        3000,
        approx(sample.x.corr(sample.y)),
    )
    rank_corr = sample.x.rank().corr(sample.y.rank())
    assert descriptive.spearman(rows, "x", "y").first() == (approx(rank_corr),)


def test_constant_column_has_null_correlations_and_z_scores(rows):
    constant_df = rows.withColumn("x", F.lit(0.1))
    assert descriptive.pearson(constant_df, "x", "y").first().pearson is None
    assert descriptive.spearman(constant_df, "x", "y").first().spearman is None
    assert features.standardize(constant_df, ["x"]).where("z_x IS NOT NULL").isEmpty()


def test_welch_matches_reference_including_degenerate_strata(spark):
    strata = {
        "both": ([1, 2, 3], [2, 4, 6]),
        "one_flat": ([1, 1], [2, 4]),
        "both_flat": ([0.1] * 3, [0.7] * 3),
        "single": ([1, 2], [5]),
        "one_sided": ([1, 2], []),
    }
    values = [
        (s, g, float(v))
        for s, groups in strata.items()
        for g in (0, 1)
        for v in groups[g]
    ]
    df = create_local_dataframe(spark, values, "stratum string, side int, v double")
    t_tests = inference.stratified_t_test(df, "v", "side", "stratum")
    actual = collect_by_key(
        t_tests, "stratum", "t_stat", "degrees_of_freedom", "p_value"
    )
    assert actual["both"][:2] == approx((-1.549193, 2.941176))
    assert actual == {
        name: approx(brute_force.welch(*groups)) for name, groups in strata.items()
    }
    assert (
        inference.stratified_t_test(df, "v", "side", "stratum", ["both"]).count() == 1
    )


def test_bootstrap_ci_approximates_numpy_and_is_deterministic(rows, sample):
    intervals = inference.group_mean_ci(rows, "x", ["g"], "id")
    assert_same_table(
        inference.group_mean_ci(rows.repartition(3), "x", ["g"], "id"), intervals
    )
    for group, n, mean, *interval in intervals.fillna("null").collect():
        values = sample.x[sample.g.fillna("null") == group]
        resampled = np.random.default_rng(0).choice(values, (5000, n)).mean(axis=1)
        assert (n, mean) == (len(values), approx(values.mean()))
        assert interval == approx(
            np.quantile(resampled, [0.025, 0.975]), abs=values.sem() / 2
        )


def test_sample_rows_is_exact_size_uniform_and_deterministic(spark):
    population = spark.range(100_000)
    sampled_df = inference.sample_rows(population, "id", 20_000)
    ids = np.sort(to_pandas(sampled_df).id.unique())
    assert len(ids) == 20_000
    assert np.abs(ids / 100_000 - np.arange(20_000) / 20_000).max() < 0.02
    assert_same_table(
        inference.sample_rows(population.repartition(5), "id", 20_000), sampled_df
    )
    assert set(
        to_pandas(inference.sample_rows(population, "id", 20_000, seed=1)).id
    ) != set(ids)
    assert inference.sample_rows(spark.range(7), "id", 20_000).count() == 7


def test_one_hot_encoding_drops_first_level(spark):
    df = create_local_dataframe(spark, zip(["a", "b c", "d-e", None]), "m string")
    encoded = features.one_hot(df, "m")
    assert encoded.columns == ["m", "m_b_c", "m_d_e"]
    expected = {"a": (0, 0), "b c": (1, 0), "d-e": (0, 1), None: (0, 0)}
    assert collect_by_key(encoded, *encoded.columns) == expected
    arrays = df.withColumn("i", features.indicator_array("m", ["b c", "d-e"]))
    assert collect_by_key(arrays, "m", "i") == {
        level: list(flags) for level, flags in expected.items()
    }
    assert df.select(features.indicator_array("m", [])).first() == ([],)
    collision_df = features.one_hot(
        create_local_dataframe(spark, zip(["A b", "a b", "a-b"]), "m string"),
        "m",
        False,
    )
    assert collision_df.columns == ["m", "m_A_b", "m_a_b_", "m_a_b__"]


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 3 things"):
        collect_bounded(spark.range(4), 3, "things")


def test_logit_matches_mllib(spark, rows):
    model = logit_fit(rows, "label", ["x", "y"])
    vectors = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(
        rows
    )
    expected = GeneralizedLinearRegression(family="binomial", tol=1e-10).fit(vectors)
    actual = (
        to_pandas(model.coefficients(spark)).set_index("term").loc[["x", "y", "const"]]
    )
    assert list(actual.coefficient) == approx(
        [*expected.coefficients, expected.intercept]
    )
    assert list(actual.std_error) == approx(expected.summary.coefficientStandardErrors)
    assert list(actual.p_value) == approx(expected.summary.pValues, rel=1e-5)
    assert model.log_likelihood == approx(-expected.summary.deviance / 2)
    assert model.null_log_likelihood == approx(-expected.summary.nullDeviance / 2)


def test_logit_excludes_single_class_levels(rows):
    df = rows.withColumn("g", F.expr("if(label = 1 AND y = 5, 'sure', nvl(g, 'none'))"))
    model = logit_fit(df, "label", ["x"], "g")
    assert (model.baseline, model.left_out) == ("a", {"sure": 1})
    fitted = logit_score(df, model, in_sample=True)
    assert fitted.where("g = 'sure' AND probability < 1").isEmpty()
    assert fitted.selectExpr("avg(probability - label)").first() == (
        approx(0, abs=1e-12),
    )
    baseline_scores = logit_score(df.replace("sure", "a"), model).drop("g")
    assert_same_table(logit_score(df, model).drop("g"), baseline_scores)


def test_logit_handles_high_cardinality_factor(spark, rows, sample):
    model = logit_fit(rows.withColumn("g", F.expr("right(id, 3)")), "label", ["x"], "g")
    assert len(model.intercepts) > MAX_INLINED_ENTRIES
    fitted_rows = sample[sample.id.str[-3:].isin(model.intercepts)]
    scored = logit_score(
        rows.withColumn("g", F.expr("right(id, 3)")), model, in_sample=True
    )
    # At the optimum, residuals sum to zero within each level and are orthogonal to each feature.
    residuals = to_pandas(scored).assign(
        residual=lambda pdf: pdf.label - pdf.probability
    )
    assert residuals.groupby("g").residual.sum().abs().max() < 1e-9
    assert residuals.residual @ residuals.x == approx(0, abs=1e-9)
    assert (residuals.residual != 0).sum() == len(fitted_rows)


@pytest.mark.parametrize(
    "feature", ["7", "2 * x + 1", "label + x / 100", "int(label = 1 AND y = 5)", "NULL"]
)
def test_logit_raises_without_unique_finite_solution(rows, feature):
    with pytest.raises(FitError):
        logit_fit(
            rows.withColumn("f", F.expr(feature)).coalesce(1), "label", ["x", "f"]
        )


def test_logit_does_not_treat_outlier_as_separation(rows):
    base_df = rows.coalesce(1)
    outlier_df = base_df.where("id = 'r0'").withColumns(
        {"x": F.lit(1e10), "label": F.lit(1)}
    )
    scaling = features.Scaling.fit(base_df.union(outlier_df), ["x"])
    model = logit_fit(scaling.apply(base_df.union(outlier_df)), "label", ["z_x", "y"])
    # The outlier is predicted with probability 1, so it does not affect the fit.
    expected = logit_fit(base_df, "label", ["x", "y"])
    x_std = scaling.deviations["x"]
    assert model.slopes["z_x"] / x_std == approx(expected.slopes["x"])
    assert model.slope_errors["z_x"] / x_std == approx(expected.slope_errors["x"])


def test_logit_detects_separation_in_first_iteration(rows):
    separated_df = rows.withColumn("tells", F.expr("int(label = 1 AND x > 0)"))
    with pytest.raises(FitError, match="separates the labels"):
        logit_fit(separated_df, "label", ["y", "tells"], max_iter=1)


def test_logit_raises_when_not_converged(rows):
    with pytest.raises(FitError, match="within 2 iterations"):
        logit_fit(rows, "label", ["x"], max_iter=2)


def test_odds_ratios_match_known_values(spark):
    terms = create_local_dataframe(
        spark, [(0.0, 1.0), (1.0, 0.5)], "coefficient double, std_error double"
    )
    assert odds_ratios(terms).first()[2:] == approx(np.exp([1, 0.020018, 1.979982]))


def test_roc_matches_known_values(spark):
    scored = create_local_dataframe(
        spark, zip([0, 0, 1, 1], [0.1, 0.5, 0.5, 0.9]), "y int, p double"
    )
    assert evaluation.roc_auc(scored, "y", "p").first() == (0.875,)
    assert sorted(evaluation.roc_curve(scored, "y", "p").collect()) == [
        (0, None, 0, 0, 0.875),
        (1, 0.9, 0, 0.5, 0.875),
        (2, 0.5, 0.5, 1, 0.875),
        (3, 0.1, 1, 1, 0.875),
    ]
    assert evaluation.roc_auc(scored.where("y = 1"), "y", "p").first() == (None,)


def test_classification_report_scores_unpredicted_class_as_zero(spark):
    predictions = create_local_dataframe(
        spark, zip([0, 0, 0, 1], [0] * 4), "y int, guess int"
    )
    report = evaluation.classification_report(predictions, "y", "guess", ("no", "yes"))
    assert collect_by_key(report, *report.columns) == {
        "no": approx((0.75, 1, 6 / 7, 3, 0.75)),
        "yes": approx((0, 0, 0, 1, 0.75)),
        "macro avg": approx((0.375, 0.5, 3 / 7, 4, 0.75)),
        "weighted avg": approx((0.5625, 0.75, 9 / 14, 4, 0.75)),
    }


def test_threshold_sweep_flags_scores_strictly_above_threshold(spark):
    probs = np.array([0, 0.07, 0.07, 0.29, np.nextafter(0.29, 1), 0.555, 0.57, 1])
    labels = np.array([0, 0, 1, 0, 1, 1, 0, 1])
    scored = create_local_dataframe(spark, zip(labels, probs), "y int, p double")
    sweep = evaluation.threshold_sweep(scored, "y", "p")
    assert collect_by_key(sweep, "threshold_pct", "flagged", "true_positives") == {
        pct: ((probs > pct / 100).sum(), labels[probs > pct / 100].sum())
        for pct in range(1, 100)
    }


@pytest.mark.parametrize("max_inlined", [0, MAX_INLINED_ENTRIES])
def test_two_way_effects_converge_with_weakly_connected_regions(
    spark, monkeypatch, max_inlined
):
    monkeypatch.setattr("orderlens.frames.MAX_INLINED_ENTRIES", max_inlined)
    rng = np.random.default_rng(5)
    members = rng.integers(0, 12, 20_000)
    regions = np.where(rng.random(20_000) < 0.001, 0, members // 2)
    values = members + 3.0 * regions + rng.normal(size=20_000)
    df = create_local_dataframe(
        spark,
        zip(map(str, members), map(str, regions), values),
        "m string, p string, v double",
    )
    design = np.hstack([np.eye(12)[members], np.eye(6)[regions]])
    exact = np.linalg.solve(
        design.T @ design + np.eye(18), design.T @ (values - values.mean())
    )
    effect_dfs = two_way_effects(df, "v", "m", "p", penalty=1)
    for effect_df, expected in zip(effect_dfs, (exact[:12], exact[12:])):
        expected_by_key = {str(key): effect for key, effect in enumerate(expected)}
        assert collect_by_key(effect_df, "key", "effect") == approx(
            expected_by_key, abs=1e-5
        )
    with pytest.raises(FitError):
        two_way_effects(df, "v", "m", "p", penalty=1, max_iter=1)


@pytest.mark.parametrize(
    ("values", "clusters"),
    [([0.5] * 9, 1), ([0, 0, 1, 1, 5], 3), ([0, 1e-4, 2e-4, 3e-4, 4e-4, 5e-4, 50], 5)],
)
def test_kmeans_cluster_count_is_min_of_k_and_distinct_points(spark, values, clusters):
    points = create_local_dataframe(spark, zip(map(float, values)), "v double")
    cluster_col, centroids = kmeans(points, ["v"], 5)
    assert len(centroids) == points.select(cluster_col).distinct().count() == clusters
