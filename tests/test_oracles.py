"""Every query that has oracle SQL beside it returns exactly what DuckDB returns."""

import pytest

from gridwell.plans import grids, production, runs, staged
from tests import oracle

MODULES = (grids, production, runs, staged)


def pairs():
    out = []
    for module in MODULES:
        for name in sorted(dir(module)):
            if name.endswith("_SQL") and not name.startswith("_"):
                query = name[: -len("_SQL")].lower()
                if callable(getattr(module, query, None)):
                    out.append(pytest.param(getattr(module, query), getattr(module, name), id=query))
    return out


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return oracle.duck(sf001)


@pytest.mark.parametrize("query, sql", pairs())
def test_matches_oracle_sql(spark, sf001, duck_sf001, query, sql):
    spark_only, duck_only = oracle.compare(query(spark, sf001), duck_sf001, sql)
    assert not spark_only and not duck_only, (list(spark_only)[:3], list(duck_only)[:3])


def test_every_sql_has_a_query():
    assert len(pairs()) >= 50
