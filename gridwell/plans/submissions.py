"""A current table of submitted records, kept up to date by merging new submissions.

The latest submission of a record replaces earlier ones. ``submitted_records`` keeps every valid
submission; merging adds to it and works out anew only the records that the batch touches. Nothing
depends on the order or size of batches, and merging rows again changes nothing, so a merge that
broke off is simply repeated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwell.operators import validate as V
from gridwell.plans.pipeline import Warehouse
from gridwell.plans.staged import ROW_ERRORS_SQL
from gridwell.sources import sinks
from gridwell.sources.tables import spread

KEY = ["source_name", "field_name", "operator", "production_date"]
#: One line of a submitted file.
LINE = ["workbook", "row_id"]
SUBMITTED = (
    "source_name string, field_name string, operator string, production_date date, "
    "volume_m3 double, received_at timestamp_ntz, workbook string, row_id bigint"
)
CURRENT = f"{SUBMITTED}, submissions bigint"


def _same(left: DataFrame, right: DataFrame, columns: list[str]):
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def latest_submissions(submitted: DataFrame) -> DataFrame:
    """One row per record: its latest submission, and how many lines have submitted it.

    Repeats of a line are dropped first, in partial aggregations, so a record that very many files
    hold is never gathered in one task.
    """
    once = submitted.groupBy(*KEY, *LINE).agg(F.max(F.struct("received_at", "volume_m3")).alias("sent"))
    place = F.struct("sent.received_at", "workbook", "row_id", "sent.volume_m3")
    latest = once.groupBy(*KEY).agg(F.max(place).alias("latest"), F.count("*").alias("submissions"))
    return latest.select(*KEY, *[f"latest.{c}" for c in ("volume_m3", "received_at", "workbook", "row_id")], "submissions")


def split_submissions(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid submissions with typed date and volume, and the others, unchanged, with their errors.

    Every rule about a single row applies; keys that several rows share are no error here.
    """
    parsed = staged.withColumns({"__volume": V.parsed_volume(staged), "__date": V.parsed_date(staged)})
    rules = V.row_rules(parsed, F.col("__volume"), F.col("__date"))
    tagged = parsed.withColumn("__errors", F.array_compact(F.array(*[F.when(failed, F.lit(name)) for name, failed in rules])))
    valid = tagged.where(F.size("__errors") == 0).select(
        "source_name", "field_name", "operator", F.col("__date").cast("date").alias("production_date"),
        F.col("__volume").alias("volume_m3"), "received_at", *LINE,
    )
    rejected = tagged.where(F.size("__errors") > 0).select(*staged.columns, F.array_join("__errors", ";").alias("validation_errors"))
    return valid, rejected


def merge_submissions(spark: SparkSession, staged: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge submitted rows into ``current_records`` and return that table.

    Rows that fail a rule are added to ``quarantined_records``, each line once.
    """
    valid, rejected = split_submissions(spread(staged))
    valid, folder = sinks.stage(spark, valid, "submissions")
    try:
        quarantine = warehouse.path("quarantined_records")
        held = sinks.read_or_empty(spark, quarantine, rejected.schema)
        rejected = rejected.dropDuplicates(LINE)
        sinks.append(rejected.join(held, _same(rejected, held, LINE), "left_anti"), quarantine)

        submitted = warehouse.path("submitted_records")
        empty = lambda schema: spark.createDataFrame([], schema).schema
        held = sinks.read_or_empty(spark, submitted, empty(SUBMITTED))
        sinks.append(valid.join(held, _same(valid, held, [*KEY, *LINE]), "left_anti").distinct(), submitted)
        held = sinks.read_or_empty(spark, submitted, empty(SUBMITTED))

        touched = valid.select(*KEY).distinct()
        current = sinks.read_or_empty(spark, warehouse.path("current_records"), empty(CURRENT))
        kept = current.join(touched, _same(current, touched, KEY), "left_anti")
        merged = latest_submissions(held.join(touched, _same(held, touched, KEY), "left_semi"))
        return sinks.replace(kept.unionByName(merged), warehouse.path("current_records"))
    finally:
        sinks.remove_own_folder(spark, folder)


#: The table that merging all of ``staged_records`` gives, in any batches.
CURRENT_RECORDS_SQL = f"""
WITH v AS (SELECT DISTINCT source_name, field_name, operator, CAST(parsed_date AS DATE) AS production_date,
                  parsed_volume AS volume_m3, received_at, workbook, row_id
           FROM ({ROW_ERRORS_SQL}) WHERE len(list_filter(errors, lambda e: e <> 'duplicate_record')) = 0)
SELECT source_name, field_name, operator, production_date, l.volume AS volume_m3, l.at AS received_at, l.workbook, l.row_id, submissions
FROM (SELECT source_name, field_name, operator, production_date, count(DISTINCT (workbook, row_id)) AS submissions,
             max({{'at': received_at, 'workbook': workbook, 'row_id': row_id, 'volume': volume_m3}}) AS l
      FROM v GROUP BY ALL)
"""
