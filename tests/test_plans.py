"""Plan shape: pruning, per-task top-k limits, no Python outside the decoder, no cross joins."""

import pytest

from gridwell.plans import grids, production, runs, staged

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonMapInArrow", "MapInArrow", "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        grids.transform_oil,
        grids.layout_errors,
        staged.tag_errors,
        staged.validation_summary,
        runs.retry_pairs,
        runs.issue_detail_fields,
        runs.run_duration_percentiles,
        production.field_share_of_total,
    ],
)
def test_no_python_and_no_cartesian(spark, sf001, query):
    text = plan(query(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_yearly_totals_read_two_columns(spark, sf001):
    text = plan(production.oil_production_by_year(spark, sf001))
    assert "ReadSchema: struct<production_date:date,volume_m3:decimal(15,2)>" in text


def test_preview_limits_rows_before_the_shuffle(spark, sf001):
    text = plan(staged.preview_records(spark, sf001))
    assert text.count("WindowGroupLimit") >= 2


def test_latest_runs_is_a_top_k(spark, sf001):
    df = runs.latest_runs(spark, sf001)
    df.collect()
    assert "TakeOrderedAndProject" in plan(df)


def test_validation_scan_skips_unused_columns(spark, sf001):
    text = plan(staged.tag_errors(spark, sf001))
    assert "note" not in text.split("ReadSchema:")[1].split("\n")[0]
