"""Test the stratified category study against a reference built from 2x2 contingency tables."""

import math

import numpy as np
import pandas as pd

from orderlens.plans import categories
from tests.support import to_pandas, run_named_sql_as_pandas


def test_mantel_haenszel_and_benjamini_hochberg(market_session, market):
    users = run_named_sql_as_pandas("eligible_first_orders", market).fillna(
        {"customer_state": "(none)"}
    )
    bridge = run_named_sql_as_pandas("first_order_categories", market).merge(
        users.user_id
    )
    is_high_gmv = users.gmv.astype(float) > users.gmv.astype(float).median()
    strata = [
        rows
        for _, rows in users.groupby(["customer_state", "delivery_status", is_high_gmv])
    ]
    n, m = np.array([(len(rows), rows.returned.sum()) for rows in strata], float).T

    def compute_stats(buyer_ids: pd.Series) -> dict:
        buyer_outcomes = [
            rows.returned[rows.user_id.isin(buyer_ids)] for rows in strata
        ]
        k, a = np.array([(len(rows), rows.sum()) for rows in buyer_outcomes], float).T
        b, c, d = k - a, m - a, n - k - m + a
        variance = (k * (n - k) * m * (n - m) / n**2 / np.maximum(n - 1, 1)).sum()
        p = (
            math.erfc(abs((a - k * m / n).sum()) / math.sqrt(2 * variance))
            if variance
            else np.nan
        )
        return {
            "users": k.sum(),
            "returning_users": a.sum(),
            "expected_returning": (k * m / n).sum(),
            "odds_ratio": (a * d / n).sum() / ((b * c / n).sum() or np.nan),
            "p_value": p,
        }

    category_stats = {
        name: compute_stats(ids) for name, ids in bridge.groupby("category").user_id
    }
    expected = pd.DataFrame(category_stats).T
    p = expected.p_value.dropna().sort_values(ascending=False)
    expected["q_value"] = (p * len(p) / p.rank(method="max")).cummin()
    actual = to_pandas(
        categories.hook_confounding_study(market_session, market)
    ).set_index("category")
    assert sorted(actual.index) == sorted(expected.index)
    np.testing.assert_allclose(
        actual.loc[expected.index, expected.columns], expected, 1e-9, 1e-10
    )
    confirmed = expected.query(
        "users > 500 & returning_users > expected_returning & q_value < 0.05"
    )
    assert set(actual.index[actual.confirmed]) == set(confirmed.index)
