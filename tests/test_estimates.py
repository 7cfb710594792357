"""Test queries with no SQL equivalent against brute-force references or their error bounds."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from orderlens.plans.catalog import QUERIES
from orderlens.plans.sql import names, build_statement
from tests import brute_force
from tests.support import (
    assert_same_table,
    run_named_sql,
    to_pandas,
    collect_by_key,
    run_sql,
    running_ahead,
    run_named_sql_as_pandas,
)

TESTED_ELSEWHERE = ["hook_confounding_study", "warehouse_incremental_refresh", *names()]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in TESTED_ELSEWHERE]


@pytest.fixture(scope="module")
def result(market_session, market):
    with running_ahead(market_session, market, QUERIES_WITHOUT_SQL) as get_result:
        yield get_result


@pytest.fixture(scope="module")
def rated(market) -> pd.DataFrame:
    """Return rated orders with their in-sample predicted probability of a bad review."""
    orders = run_named_sql_as_pandas("rated_orders", market)
    has_both_classes = (
        orders.groupby("payment_method").bad_review.transform("nunique") == 2
    )
    probs = brute_force.ReviewModel.fit(orders).predict(orders)
    return orders.assign(chance=np.where(has_both_classes, probs, orders.bad_review))


@pytest.fixture(scope="module")
def eligible(market) -> pd.DataFrame:
    users = run_named_sql_as_pandas("user_metrics", market)
    return users[users.eligible_repurchase_90d == 1].dropna(subset="avg_delay_days")


def expected_delay_ttest(users: pd.DataFrame):
    samples = (
        users.avg_delay_days[users.repurchase_within_90d == label] for label in (0, 1)
    )
    return approx(brute_force.welch(*samples), abs=1e-7)


def test_one_hot(result, rated):
    actual = to_pandas(result("one_hot"))
    assert sorted(actual.order_id) == sorted(rated.order_id)
    expected = pd.get_dummies(actual.payment_method, drop_first=True)
    np.testing.assert_array_equal(actual.iloc[:, 2:], expected)


def test_bad_review_logit(result, rated):
    expected = brute_force.ReviewModel.fit(rated)
    terms = to_pandas(result("bad_review_logit"))
    terms = terms.set_index(
        terms.payment_level.where(terms.payment_level != "", terms.term)
    )
    assert len(terms) == len(expected.coefficients)
    terms = terms.loc[["const", *brute_force.NUMERIC_FEATURES, *expected.methods]]
    assert list(terms.coefficient) == approx(expected.coefficients, abs=1e-8)
    assert list(terms.std_error) == approx(expected.errors)
    assert list(terms.ci_low) == approx(
        np.exp(expected.coefficients - 1.959964 * expected.errors)
    )


def test_fit_summary_and_ranked_odds_ratios(result, rated):
    num_classes = rated.groupby("payment_method").bad_review.nunique()
    summary = result("logit_fit").first()
    assert summary.model_rows == len(rated)
    assert summary.left_out_levels == list(num_classes[num_classes == 1].index)
    expected = np.exp(brute_force.ReviewModel.fit(rated).coefficients[1:])
    assert sorted(to_pandas(result("odds_ratios")).odds_ratio) == approx(
        sorted(expected)
    )


def test_bad_review_scores(result, rated):
    scores = collect_by_key(result("bad_review_scores"), "order_id", "probability")
    assert scores == approx(dict(zip(rated.order_id, rated.chance)), abs=1e-9)


def test_unreviewed_orders_are_scored(result, market, rated):
    unreviewed = (
        run_named_sql_as_pandas("orders_obt", market)
        .query("has_review == 0")
        .dropna(subset="delay_days")
    )
    probs = brute_force.ReviewModel.fit(rated).predict(unreviewed)
    scores = collect_by_key(result("logit_score"), "order_id", "probability")
    assert scores == approx(dict(zip(unreviewed.order_id, probs)), abs=1e-9)


def test_bad_review_roc(result, rated):
    expected_auc = approx(brute_force.pairwise_auc(rated.bad_review, rated.chance))
    assert result("roc_auc").first() == (expected_auc,)
    curve = to_pandas(result("bad_review_roc_curve")).sort_values("point_no")
    assert list(curve.point_no) == list(range(rated.chance.nunique() + 1))
    assert list(curve.threshold[1:]) == approx(sorted(set(rated.chance), reverse=True))
    assert np.trapezoid(curve.tpr, curve.fpr) == expected_auc
    assert list(curve.auc.unique()) == [expected_auc]


def test_bad_review_classification(result, rated):
    y_pred = rated.chance > 0.5
    y_true = rated.bad_review == 1
    report = result("bad_review_classification_report")
    actual = collect_by_key(report, "class_name", "recall_score", "support", "accuracy")
    assert actual["Bad Review"] == approx(
        (y_pred[y_true].mean(), y_true.sum(), (y_pred == y_true).mean())
    )
    sweep = result("bad_review_threshold_sweep")
    assert collect_by_key(
        sweep, "threshold_pct", "bad_orders", "flagged", "true_positives"
    ) == {
        pct: (
            y_true.sum(),
            (rated.chance > pct / 100).sum(),
            (rated.chance[y_true] > pct / 100).sum(),
        )
        for pct in range(1, 100)
    }


def test_bad_review_holdout(result, rated):
    dated = rated.dropna(subset="purchase_ts")
    day = dated.purchase_ts.to_numpy().astype("datetime64[D]").astype(int)
    splits = {
        "train": dated[day.max() - day >= 90],
        "test": dated[day.max() - day < 90],
    }
    model = brute_force.ReviewModel.fit(splits["train"])

    def compute_metrics(orders):
        y_true = orders.bad_review
        probs = model.predict(orders)
        brier = np.square(probs - y_true).mean()
        auc = brute_force.pairwise_auc(y_true, probs)
        return approx((len(orders), y_true.mean(), probs.mean(), brier, auc))

    actual = result("bad_review_holdout")
    assert collect_by_key(actual, *actual.columns) == {
        name: compute_metrics(rows) for name, rows in splits.items()
    }


def test_stream_bad_review_alerts(result, market, rated):
    current = run_named_sql_as_pandas("obt_incremental_refresh", market).dropna(
        subset="delay_days"
    )
    changed = current[
        current.order_id.isin(
            run_named_sql_as_pandas("latest_updates", market).order_id
        )
    ]
    probs = brute_force.ReviewModel.fit(rated).predict(changed)
    alerts = result("stream_bad_review_alerts")
    assert collect_by_key(alerts, *alerts.columns) == {
        order_id: (approx(delay), approx(prob), prob > 0.5)
        for order_id, delay, prob in zip(changed.order_id, changed.delay_days, probs)
    }


def test_delivery_experience_analysis(result, market, rated):
    (actual,) = result("delivery_experience_analysis").collect()
    y_true = rated.bad_review == 1
    model_loglik, null_loglik = (
        np.log(np.where(y_true, p, 1 - p)).sum() for p in (rated.chance, y_true.mean())
    )
    correlation = run_named_sql_as_pandas("delay_score_correlation", market).drop(
        columns="pair_count"
    )
    medians = (
        run_named_sql_as_pandas("fulfillment_cliff", market)
        .set_index("delivery_status")
        .median_score
    )
    assert actual == approx(
        (
            *correlation.iloc[0],
            *medians[["OnTime", "Late_Small", "Late_Severe"]],
            len(rated),
            np.exp(brute_force.ReviewModel.fit(rated).coefficients[1]),
            model_loglik,
            null_loglik,
            1 - model_loglik / null_loglik,
            brute_force.pairwise_auc(y_true, rated.chance),
            (y_true == (rated.chance > 0.5)).mean(),
        )
    )


def test_delay_risk_monotone_fit(result, rated):
    by_hour = rated.groupby(
        np.ceil((rated.delay_days * 86400).round() / 3600)
    ).bad_review
    actual = to_pandas(result("delay_risk_monotone_fit")).sort_values("delay_hour")
    np.testing.assert_array_equal(
        actual.iloc[:, :3], by_hour.agg(["count", "sum"]).reset_index()
    )
    assert list(actual.fitted_risk) == approx(
        brute_force.isotonic(by_hour.sum(), by_hour.count())
    )


def test_approx_fulfillment_quantiles(result, market):
    measures = [
        "approve_hours",
        "handling_days",
        "shipping_days",
        "total_fulfill_days",
        "delay_days",
    ]
    orders = run_named_sql_as_pandas("orders_obt", market).fillna(
        {"customer_state": "null"}
    )
    groups = (
        orders.melt("customer_state", measures)
        .dropna()
        .groupby(["customer_state", "variable"])
    )
    actual = result("approx_fulfillment_quantiles").fillna("null").collect()
    assert len(actual) == len(groups)
    for state, measure, n, *estimates in actual:
        values = groups.get_group((state, measure)).value
        assert n == len(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (values < estimate).sum() <= (quantile + 0.001) * n + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * n - 1


def test_repurchase_diagnosis(result, market, eligible):
    (actual,) = result("repurchase_diagnosis").collect()
    rate, ltv = (
        run_named_sql_as_pandas(n, market).iloc[0]
        for n in ("repurchase_rate", "ltv_comparison")
    )
    delays = eligible.groupby("repurchase_within_90d").avg_delay_days
    assert actual[:11] == approx((*rate, *ltv, *delays.count(), *delays.mean()))
    assert actual[11:14] == expected_delay_ttest(eligible)
    assert actual.significant == (actual.p_value < 0.05)
    assert result("welch_t_test").first()[:-1] == approx(actual[7:-1])


def test_state_delay_t_tests(result, eligible):
    t_tests = result("state_delay_t_tests")
    assert collect_by_key(
        t_tests, "primary_state", "t_stat", "degrees_of_freedom", "p_value"
    ) == {
        state: expected_delay_ttest(users)
        for state, users in eligible.groupby("primary_state")
    }


def test_cohort_delay_t_tests(result, eligible):
    cohorts = eligible.groupby(eligible.first_order_date.astype(str).str[:7])
    t_tests = result("stratified_t_test")
    assert collect_by_key(
        t_tests, "cohort_month", "t_stat", "degrees_of_freedom", "p_value"
    ) == {month: expected_delay_ttest(users) for month, users in cohorts}


def test_mean_score_confidence_intervals(result, market):
    reviewed = run_named_sql_as_pandas("orders_obt", market).dropna(
        subset="review_score"
    )
    assert collect_by_key(
        result("group_mean_ci"), "delivery_status", "ci_low", "mean", "ci_high"
    ) == {
        status: approx(
            tuple(s.mean() + s.sem() * np.array([-1.96, 0, 1.96])), abs=s.sem() / 2
        )
        for status, s in reviewed.groupby("delivery_status").review_score
    }


def test_top_state_delay_ci(result, market, eligible):
    top_state_users = eligible.merge(run_named_sql_as_pandas("top_states", market))
    groups = top_state_users.groupby(
        ["primary_state", "repurchase_within_90d", "state_users"]
    ).avg_delay_days
    actual = result("top_state_delay_ci").collect()
    assert len(actual) == len(groups)
    for *group_key, user_count, mean, ci_low, ci_high in actual:
        delays = groups.get_group(tuple(group_key))
        assert (user_count, mean) == (len(delays), approx(delays.mean()))
        assert delays.min() <= ci_low <= ci_high <= delays.max()
        if user_count >= 30:
            bootstrap_means = (
                np.random.default_rng(0)
                .choice(delays, (10_000, user_count))
                .mean(axis=1)
            )
            expected = np.quantile(bootstrap_means, [0.025, 0.975])
            assert [ci_low, ci_high] == approx(expected, abs=delays.sem() / 2)


def test_sample_larger_than_table_returns_all_rows(result, market):
    expected = run_named_sql("ltv_windows", market).drop_columns("monetary_365d")
    assert_same_table(result("ltv_sample"), expected)


def test_repurchase_logit(result, market):
    first_orders = run_named_sql_as_pandas("eligible_first_orders", market).dropna(
        subset="delay_days"
    )
    features = first_orders[brute_force.NUMERIC_FEATURES].astype(float)
    z_scores = (features - features.mean()) / features.std()
    design = np.column_stack(
        [np.ones(len(first_orders)), z_scores, first_orders.is_voucher_user]
    )
    estimates = zip(*brute_force.newton_logit(design, first_orders.returned.to_numpy()))
    terms = ["const", *brute_force.NUMERIC_FEATURES, "is_voucher_user"]
    actual = result("repurchase_logit")
    assert collect_by_key(actual, "term", "users", "coefficient", "std_error") == {
        term: approx((len(first_orders), *estimate))
        for term, estimate in zip(terms, estimates)
    }


def test_approx_value_ntiles(result, market):
    ntiles = result("approx_value_tiles")
    amount_cols = ntiles.columns[1:4]
    score_cols = ntiles.columns[4:]
    users = run_named_sql("user_metrics", market).select(["user_id", *amount_cols])
    assert_same_table(ntiles.drop(*score_cols), users)
    actual = to_pandas(ntiles)
    for amount_col, score_col in zip(amount_cols, score_cols):
        values = actual[amount_col].astype(float)
        n = len(actual)
        assert (actual.groupby(amount_col)[score_col].nunique() == 1).all()
        assert (
            values.rank(method="min") - 1 <= (actual[score_col] / 5 + 0.001) * n + 1
        ).all()
        assert (
            values.rank(method="max") >= ((actual[score_col] - 1) / 5 - 0.001) * n - 1
        ).all()


def test_user_value_clusters(result, market):
    users = run_named_sql_as_pandas("user_rfm", market).dropna(
        subset=["user_id", "recency_days"]
    )
    actual = to_pandas(result("user_value_clusters")).merge(users, how="outer")
    log_spend = np.log1p(actual.monetary.astype(float).clip(lower=0))
    features = np.column_stack(
        [actual.recency_days, np.log(actual.frequency), log_spend]
    )
    points = actual[["z_recency", "z_frequency", "z_monetary"]]
    expected = (features - features.mean(axis=0)) / features.std(axis=0, ddof=1)
    np.testing.assert_allclose(points, expected, atol=1e-9, equal_nan=False)

    centroids = points.groupby(actual.cluster_no).mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.z_monetary.is_monotonic_increasing
    )
    sq_distances = np.square(
        points.to_numpy()[:, None] - centroids.to_numpy()[None]
    ).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(actual)), actual.cluster_no - 1]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.98
    assert assigned_sq_distances.sum() <= 1.05 * brute_force.min_kmeans_cost(
        points.to_numpy(), 5
    )


def test_approx_distinct_buyers(result, market):
    exact = run_sql(
        f"""SELECT ifnull(category, 'unknown') AS name, purchase_month, count(*) AS line_count,
            count(DISTINCT user_id) AS users
        FROM ({build_statement("items_atomic")}) JOIN ({build_statement("orders_obt")}) USING (order_id)
        WHERE user_id IS NOT NULL AND purchase_month IS NOT NULL
        GROUP BY CUBE (name, purchase_month)""",
        market,
    )
    actual = {row[:2]: row[2:] for row in result("approx_distinct_buyers").collect()}
    assert actual == {
        (category, month): (line_count, approx(user_count, rel=0.05, abs=2))
        for category, month, line_count, user_count in map(
            dict.values, exact.to_pylist()
        )
    }


def test_approx_breach_heavy_hitters(result, market):
    exact = (
        run_named_sql_as_pandas("stream_seller_breaches", market)
        .set_index("seller_id")
        .breaches
    )
    total = exact.sum()
    actual = to_pandas(result("approx_heavy_breachers")).set_index("seller_id")
    assert set(exact[exact > total / 1000].index) <= set(actual.index)
    assert (exact[actual.index] >= total / 2000).all()
    assert ((exact[actual.index] - actual.approx_breaches).abs() <= total / 2000).all()
    assert set(actual.total_breaches) == {total}


def test_seller_delay_effects(result, market):
    shipments = run_named_sql_as_pandas("seller_sla_audit", market)[
        ["order_id", "seller_id"]
    ].drop_duplicates()
    observed = shipments.merge(run_named_sql_as_pandas("orders_obt", market))
    observed = observed[["seller_id", "customer_state", "total_fulfill_days"]].dropna()
    design = pd.get_dummies(
        observed.iloc[:, :2], prefix=["seller", "state"], dtype=float
    )
    centered_days = observed.total_fulfill_days - observed.total_fulfill_days.mean()
    exact = np.linalg.solve(
        design.T @ design + 10 * np.eye(design.shape[1]), design.T @ centered_days
    )
    actual = result("seller_delay_effects").collect()
    assert {f"{kind}_{key}": (n, effect) for kind, key, n, effect in actual} == {
        name: (design[name].sum(), approx(effect, abs=1e-4))
        for name, effect in zip(design, exact)
    }


def test_forecast_returns_one_probability_per_open_order(result, market):
    open_orders = run_sql(
        f"""WITH raw_orders AS ({build_statement("orders_upsert")})
        SELECT order_id FROM ({build_statement("typed_orders")})
        WHERE order_status IN ('created', 'approved', 'shipped') AND delivered_ts IS NULL""",
        market,
    )
    actual = to_pandas(result("in_transit_severe_delay_forecast"))
    assert sorted(actual.order_id) == sorted(open_orders["order_id"].to_pylist())
    assert actual.severe_delay_probability.between(0, 1).all()
    assert set(actual.query("days_left <= 0").severe_delay_probability) == {1}


def test_forecast_is_calibrated_on_holdout_period(result):
    for stage in result("in_transit_forecast_backtest").collect():
        prob = stage.mean_probability
        sampling_error = np.sqrt(prob * (1 - prob) / stage.orders)
        assert stage.severe_rate == approx(prob, abs=3 * sampling_error)
