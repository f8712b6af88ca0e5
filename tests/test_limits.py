"""Values beyond the usual range keep their exact meaning."""

from pyspark.sql import functions as F

from gridwell.functions.expressions import round_half_even
from gridwell.operators import reshape as R
from gridwell.plans.runs import detail_fields
from tests.grids import make_grid, oil_report


def test_rounding_is_exact_at_every_size(spark):
    values = [123456789012345.67, 1e307, -98765432109876.125, 2.675, -0.125, 4503599627370495.5, 35184372088832.995, 1e16, 0.005]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", round_half_even("v", 2).alias("r")).collect()
    assert [r["r"] for r in rows] == [round(v, 2) for v in values]


def test_huge_integer_in_year_header_is_skipped(spark):
    grid = make_grid(spark, {"landing/crude_oil/a.xlsx": ("crude_oil", oil_report(values=(1.0, 2.0, 3.0), years=(2016, "99999999999999999999", 2018)))})
    years = R.reshape(grid).records.select(F.year("production_date").alias("y")).collect()
    assert sorted(r["y"] for r in years) == [2016, 2018]


def test_only_bare_tokens_become_json_null(spark):
    detail = '{"field_name": "a: NaN, b", "volume_m3":' + " " * 40 + 'NaN, "operator": "x"}'
    issues = spark.createDataFrame([(1, detail)], "issue_id long, issue_detail string")
    row = detail_fields(issues).first()
    assert (row["field_name"], row["operator"], row["volume_m3"]) == ("a: NaN, b", "x", None)
