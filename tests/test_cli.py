"""Command line entry point."""

import pytest

from gridwell.__main__ import find_query, main


def test_query_to_parquet(spark, sf001, workdir):
    out = f"{workdir}/result"
    assert main(["query", "gas_production_by_year", "--tables", sf001, "--output", out]) == 0
    assert spark.read.parquet(out).count() == find_query("gas_production_by_year")(spark, sf001).count()


def test_unknown_query():
    with pytest.raises(SystemExit):
        find_query("no_such_query")
