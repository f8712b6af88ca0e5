"""Chains of failed runs, against rows written by hand for a made-up log."""

import datetime as dt

from gridwell.operators import audit


def test_chains(spark):
    at = lambda day, hour=0: dt.datetime(2025, 5, day, hour)
    runs = [
        ("a", "oil", at(1), "failed"), ("b", "oil", at(1, 2), "failed"), ("c", "oil", at(1, 3), "running"),
        ("d", "oil", at(4), "failed"), ("e", "oil", at(6), "success"), ("f", "oil", at(6), "failed"),
        ("g", "oil", at(6, 1), "success"), ("h", "oil", at(7), "success"), ("i", "oil", at(8), "failed"),
        ("j", "oil", at(9), "failed"), ("k", "oil", None, "success"), ("l", "gas", at(9), "failed"), ("m", "gas", at(9), "success"),
    ]
    chains = audit.rerun_chains(spark.createDataFrame(runs, "run_id string, source_name string, started_at timestamp_ntz, status string"))
    assert {tuple(r) for r in chains.collect()} == {
        ("oil", "a", at(1), 3, "e", at(6), 5 * 86400.0),
        ("oil", "f", at(6), 1, "g", at(6, 1), 3600.0),
        ("oil", "i", at(8), 2, None, None, None),
        ("gas", "l", at(9), 1, "m", at(9), 0.0),
    }
