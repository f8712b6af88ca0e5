"""Merging of submitted records: the result depends on the rows only, not on how they arrive."""

import datetime as dt

import pytest

from gridwell.plans import submissions
from gridwell.plans.pipeline import Warehouse
from tests import oracle

SCHEMA = (
    "workbook string, row_id long, source_name string, field_name string, operator string, "
    "production_date string, volume_m3 string, received_at timestamp_ntz, note string"
)


def at(day):
    return dt.datetime(2025, 3, day)


# Made-up submissions: corrections, a file delivered twice, ties, and rows that break a rule.
ROWS = [
    ("b.csv", 0, "condensate", "Pentane", "Ardent", "2025-01-01", "10", at(2), None),
    ("a.csv", 0, "condensate", "Pentane", "Ardent", "2025-01-01 06:00:00", "11", at(3), "correction"),
    ("a.csv", 0, "condensate", "Pentane", "Ardent", "2025-01-01 06:00:00", "11", at(3), "correction"),
    ("a.csv", 7, "condensate", "Pentane", "Ardent", "01/01/2025", "12.5", at(3), None),
    ("c.csv", 1, "condensate", "pentane", "Ardent", "2025-01-01", "1", at(1), None),
    ("c.csv", 2, "condensate", "Pentane", "Ardent", "2025-01-01", "-1", at(9), None),
    ("c.csv", 3, "condensate", " ", "Ardent", "2025-01-01", "n/a", at(9), None),
]
CURRENT = {
    ("condensate", "Pentane", "Ardent", dt.date(2025, 1, 1), 12.5, at(3), "a.csv", 7, 3),
    ("condensate", "pentane", "Ardent", dt.date(2025, 1, 1), 1.0, at(1), "c.csv", 1, 1),
}


@pytest.mark.parametrize("batches", [[ROWS], [ROWS[::-1]], [ROWS[4:], ROWS[:2], ROWS[1:4], ROWS], [[r] for r in ROWS[:4]] + [ROWS[3:]]])
def test_batches_do_not_matter(spark, workdir, batches):
    warehouse = Warehouse(workdir)
    for batch in batches:
        merged = submissions.merge_submissions(spark, spark.createDataFrame(batch, SCHEMA), warehouse)
    assert {tuple(r) for r in merged.collect()} == CURRENT and merged.count() == 2
    rejected = spark.read.parquet(warehouse.path("quarantined_records")).collect()
    assert sorted((r["row_id"], r["volume_m3"], r["validation_errors"]) for r in rejected) == [
        (2, "-1", "negative_volume"), (3, "n/a", "missing_field_name;invalid_volume"),
    ]


def test_merge_equals_sql(spark, workdir, sf001):
    staged = spark.read.parquet(f"{sf001}/staged_records.parquet")
    merged = submissions.merge_submissions(spark, staged, Warehouse(workdir))
    spark_only, duck_only = oracle.compare(merged, oracle.duck(sf001), submissions.CURRENT_RECORDS_SQL)
    assert not spark_only and not duck_only
