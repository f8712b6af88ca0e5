"""Laws that tie the staged-record views together on a whole table."""

from pyspark.sql import functions as F

from gridwell.plans import staged


def test_issue_rows_equal_failures_per_source(spark, sf001):
    issues = staged.explode_issues(spark, sf001)
    per_source = {r["source_name"]: r["n"] for r in issues.groupBy("source_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    failures = {
        r["source_name"]: r["n"]
        for r in staged.errors_by_type(spark, sf001).groupBy("source_name").agg(F.sum("failures").alias("n")).collect()
    }
    assert per_source == failures
    assert issues.select("issue_id").distinct().count() == issues.count()
    assert issues.select("source_name", "pipeline_run_id").distinct().count() == len(per_source)


def test_valid_and_rejected_partition_the_input(spark, sf001):
    total = staged.staged(spark, sf001).count()
    assert staged.valid_records(spark, sf001).count() + staged.rejected_records(spark, sf001).count() == total
    copies = staged.drop_exact_duplicates(spark, sf001).agg(F.sum("copies")).first()[0]
    assert copies == total


def test_invalid_volume_and_negative_volume_exclude_each_other(spark, sf001):
    tags = staged.tag_errors(spark, sf001)
    both = tags.where(F.array_contains("errors", "invalid_volume") & F.array_contains("errors", "negative_volume")).count()
    dates = tags.where(
        F.array_contains("errors", "invalid_production_date") & F.array_contains("errors", "invalid_production_year")
    ).count()
    assert both == 0 and dates == 0
