"""Every query that has reference SQL returns the same rows as DuckDB running it."""

import pytest

from dockflow.jobs import batch
from dockflow.sql_checks import reference_sql
from oracle import assert_same

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, sf001, name):
    assert_same(getattr(batch, name)(spark, sf001), SQL[name], sf001)
