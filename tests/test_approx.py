"""Approximate queries against exact answers, within their stated error bounds."""

from bisect import bisect_right

from pyspark.sql import functions as F

from gridwell.plans import staged


def test_distinct_fields_within_five_percent(spark, data_root):
    folder = f"{data_root}/sf0.1"
    got = {(r["source_name"], r["production_year"]): r["distinct_fields"] for r in staged.approx_distinct_fields(spark, folder).collect()}
    s = staged.staged(spark, folder)
    date = staged.V.parsed_date(s)
    exact = {
        (r["source_name"], r["y"]): r["n"]
        for r in s.where(F.col("field_name").isNotNull() & date.isNotNull())
        .groupBy("source_name", F.year(date).alias("y"))
        .agg(F.countDistinct("field_name").alias("n"))
        .collect()
    }
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n


def test_volume_quantiles_within_one_percent_of_rank(spark, sf001):
    got = {r["source_name"]: r for r in staged.approx_volume_quantiles(spark, sf001).collect()}
    valid = staged.valid_records(spark, sf001).select("source_name", "volume_m3").collect()
    by_source = {}
    for r in valid:
        by_source.setdefault(r["source_name"], []).append(r["volume_m3"])
    assert set(got) == set(by_source)
    for source, values in by_source.items():
        values.sort()
        for column, q in (("q50", 0.5), ("q95", 0.95), ("q99", 0.99)):
            v = got[source][column]
            assert v in values
            assert abs(bisect_right(values, v) / len(values) - q) <= 0.01
