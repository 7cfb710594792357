"""Every query with a reference SQL implementation returns the same result as that SQL."""

import pytest

from orderlens.plans import sql
from orderlens.plans.catalog import QUERIES
from tests.support import assert_same_table, run_named_sql, running_ahead

QUERIES_WITH_SQL = [name for name in QUERIES if name in sql.names()]


@pytest.fixture(scope="module")
def result(market_session, market):
    with running_ahead(market_session, market, QUERIES_WITH_SQL) as get_result:
        yield get_result


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(result, market, name):
    assert_same_table(result(name), run_named_sql(name, market))
