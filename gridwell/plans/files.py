"""Queries over raw landing files (``workbook_files``): input checks and decoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwell.operators import reshape as R
from gridwell.sources.tables import read_table, spread
from gridwell.sources.workbooks import check_files, decode_files
from gridwell.sources.xlsx import OK
from gridwell.specs import SPECS


#: Layout status of a report sheet without any rows, from which a refresh takes none.
EMPTY_SHEET = "empty_sheet"


def landing(spark: SparkSession, base: str) -> DataFrame:
    """Landing files; decoding is CPU-bound, so a table in few splits is spread over cores."""
    return spread(read_table(spark, base, "workbook_files"))


def check_inputs(spark: SparkSession, base: str) -> DataFrame:
    """Input status of every landing file, checked before any decoding."""
    return check_files(landing(spark, base))


def scan_workbooks(spark: SparkSession, base: str) -> DataFrame:
    """Every sheet of every readable .xlsx file as positional grid rows."""
    files = landing(spark, base).where(F.lower("path").endswith(".xlsx"))
    return decode_files(files)


def landing_file_readiness(spark: SparkSession, base: str) -> DataFrame:
    """Per landing file of a known source: its input status, the layout status of its
    decoded report sheet (when the input is ok), and whether a refresh would accept it.

    A refresh refuses a source when any of its files is not ready; this lists which and why.
    """
    files = landing(spark, base).withColumn("source_name", F.regexp_extract("path", r"landing/([^/]+)/", 1))
    known = files.where(F.col("source_name").isin([s.source_name for s in SPECS]))
    status = check_files(known)
    ok_files = known.join(status.where(F.col("status") == OK), "path", "left_semi")
    grid = R.with_source_from_path(decode_files(ok_files, {s.sheet for s in SPECS}))
    layout = R.reshape(grid).layout.select(F.col("workbook").alias("path"), F.col("status").alias("layout_status"))
    out = known.select("path", "source_name").join(status, "path").join(layout, "path", "left")
    layout_status = F.when(F.col("status") == OK, F.coalesce(F.col("layout_status"), F.lit(EMPTY_SHEET)))
    return out.select(
        "path",
        "source_name",
        F.col("status").alias("input_status"),
        layout_status.alias("layout_status"),
        ((F.col("status") == OK) & layout_status.isin(R.LAYOUT_OK, EMPTY_SHEET)).alias("ready"),
    )
