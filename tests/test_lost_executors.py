"""Queries that depend on row order or randomness stay deterministic when stages are recomputed."""

import pytest

from orderlens.plans.catalog import QUERIES
from tests.support import assert_same_table


def lose_all_shuffle_output(spark) -> None:
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize("name", ["roc_curve", "seller_review_queue", "group_mean_ci"])
@pytest.mark.usefixtures("as_on_a_cluster")
def test_recomputed_stages_return_same_rows(spark, awkward_market, name):
    result_df = QUERIES[name](spark, awkward_market)
    expected = result_df.toArrow()
    lose_all_shuffle_output(spark)
    assert expected.num_rows > 0
    assert_same_table(result_df, expected)
