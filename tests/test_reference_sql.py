"""Every query that has reference SQL returns exactly what the SQL returns."""

from __future__ import annotations

import pytest

from carelens import queries
from carelens.plans.oracle import oracle_queries

from compare import assert_same, duck_connection

REFERENCE = oracle_queries()


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_matches_reference_sql(spark, small_dir, name):
    con = duck_connection(small_dir)
    df = getattr(queries, name)(spark, small_dir)
    assert_same(df, con, REFERENCE[name], name)
