"""Validation rules, quarantine, summaries and issue rows."""

import json

import pytest
from pyspark.sql import functions as F

from gridwell.operators import validate as V

SCHEMA = "workbook string, row_id long, source_name string, field_name string, operator string, production_date string, volume_m3 long"
BASE = ("Condensate", "Westfork", "2011-07-01", 42)


def frame(spark, rows, schema=SCHEMA):
    return spark.createDataFrame([("f", i, "crude_oil", *r) for i, r in enumerate(rows)], schema)


def run(spark, rows, schema=SCHEMA):
    valid, rejected, summary = V.validate(frame(spark, rows, schema))
    return valid.collect(), rejected.collect(), summary.first()


@pytest.mark.parametrize(
    "change, rule",
    [
        ({0: "\u00a0 "}, "missing_field_name"),
        ({1: None}, "missing_operator"),
        ({3: None}, "invalid_volume"),
        ({3: -42}, "negative_volume"),
        ({2: "2011-02-30"}, "invalid_production_date"),
        ({2: "2101-07-01"}, "invalid_production_year"),
    ],
)
def test_each_rule_alone(spark, change, rule):
    row = tuple(change.get(i, value) for i, value in enumerate(BASE))
    valid, rejected, summary = run(spark, [row, ("Propane", *BASE[1:])])
    assert [r["field_name"] for r in valid] == ["Propane"] and len(rejected) == 1
    assert rejected[0]["validation_errors"] == rule
    assert summary["errors_by_type"] == {rule: 1}


def test_shared_key_rejects_all_its_records(spark):
    valid, rejected, summary = run(spark, [BASE, (*BASE[:3], 43), BASE, ("Propane", *BASE[1:])])
    assert len(valid) == 1 and sorted(r["volume_m3"] for r in rejected) == [42, 42, 43]
    assert summary["errors_by_type"] == {"duplicate_record": 3}


def test_errors_accumulate_in_rule_order(spark):
    schema = SCHEMA.replace("volume_m3 long", "volume_m3 string")
    rows = [(None, " ", "1850-01-01", "x")]
    _, rejected, _ = run(spark, rows, schema)
    assert rejected[0]["validation_errors"] == "missing_field_name;missing_operator;invalid_volume;invalid_production_year"


def test_duplicate_key_is_raw(spark):
    valid, rejected, _ = run(spark, [BASE, ("Condensate ", *BASE[1:])])
    assert len(valid) == 2 and rejected == []


def test_null_keys_are_duplicates(spark):
    _, rejected, _ = run(spark, [(None, *BASE[1:]), (None, *BASE[1:])])
    assert [r["validation_errors"] for r in rejected] == ["missing_field_name;duplicate_record"] * 2


def test_missing_columns_reject_whole_feed(spark):
    df = spark.createDataFrame(
        [("f", i, "crude_oil", "A", "2024-01-01", "x") for i in range(3)],
        "workbook string, row_id long, source_name string, field_name string, production_date string, extra string",
    )
    valid, rejected, summary = V.validate(df)
    s = summary.first()
    assert valid.count() == 0 and rejected.count() == 3
    assert (s["rows_rejected"], s["error_rate"], s["errors_by_type"]) == (3, 1.0, {"missing_required_columns": 2})
    assert s["missing_columns"] == ["operator", "volume_m3"]
    assert set(rejected.columns) >= {"extra", "validation_errors"}


@pytest.mark.parametrize("rejected, total, rate", [(1, 32, 0.0312), (1, 160, 0.0063), (0, 5, 0.0)])
def test_error_rate_rounding(spark, rejected, total, rate):
    df = spark.createDataFrame([(rejected, total)], "r long, n long")
    assert df.select(V.error_rate(F.col("r"), F.col("n"))).first()[0] == rate


def test_valid_rows_are_typed(spark):
    schema = SCHEMA.replace("volume_m3 long", "volume_m3 string")
    valid, _, _ = run(spark, [("A", "X", "01/31/2024", " 12.50 "), ("B", "X", "2024-02-01 10:00:00", "1e3")], schema)
    got = sorted((r["field_name"], str(r["production_date"]), r["volume_m3"]) for r in valid)
    assert got == [("A", "2024-01-31", 12.5), ("B", "2024-02-01", 1000.0)]


def test_issue_rows_carry_record_json(spark):
    schema = SCHEMA.replace("volume_m3 long", "volume_m3 string")
    _, rejected, _ = V.validate(frame(spark, [(None, "X", "2024-01-01", "n/a")], schema))
    issues = V.issue_rows(rejected, F.lit("run-1"), F.current_timestamp()).collect()
    assert [i["issue_type"] for i in issues] == ["missing_field_name", "invalid_volume"]
    detail = json.loads(issues[0]["issue_detail"])
    assert detail["field_name"] is None and detail["volume_m3"] == "n/a"
    assert detail["validation_errors"] == "missing_field_name;invalid_volume" and detail["source_name"] == "crude_oil"
    assert len({i["issue_id"] for i in issues}) == 2


def test_valid_plus_rejected_is_input(spark, sf001):
    staged = spark.read.parquet(f"{sf001}/staged_records.parquet")
    valid, rejected, summary = V.validate(staged)
    s = summary.agg(F.sum("rows_extracted"), F.sum("rows_valid"), F.sum("rows_rejected")).first()
    assert valid.count() + rejected.count() == staged.count() == s[0] == s[1] + s[2]
