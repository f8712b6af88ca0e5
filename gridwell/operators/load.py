"""Load shaping: storage types, insert-order ids and storage-constraint checks."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridwell.functions.expressions import ntz_literal
from gridwell.operators.sequence import number_in_order
from gridwell.schemas import ISSUE_LIMITS, PRODUCTION_LIMITS, RUN_LIMITS

PRODUCTION_COLUMNS = ("id", "field_name", "operator", "production_date", "volume_m3", "province", "loaded_at")


def conform_production(valid: DataFrame, loaded_at: dt.datetime, province: str | Column = "AB") -> DataFrame:
    """Cast valid records to storage types and stamp province and load time.

    volume_m3 becomes decimal(15,2); the double was already rounded to 2 places.
    """
    return valid.select(
        "source_name",
        "workbook",
        F.col("row_id").cast("long"),
        "field_name",
        "operator",
        F.col("production_date").cast("date"),
        F.col("volume_m3").cast("decimal(15,2)").alias("volume_m3"),
        F.lit(province).alias("province"),
        ntz_literal(loaded_at).alias("loaded_at"),
    )


def assign_ids(rows: DataFrame, group: Sequence[str] = ("source_name",)) -> DataFrame:
    """Number rows 1..n per group in (workbook, row_id) order, without gaps.

    Numbering works on bounded pieces (ranges of workbooks, blocks of row ids), so even a
    single-source load of any size and any number of workbooks is ranked in bounded tasks.
    """
    return number_in_order(rows, list(group), "workbook", "row_id", [], "id", start=1)


def production_rows(conformed_with_ids: DataFrame) -> DataFrame:
    return conformed_with_ids.select(*PRODUCTION_COLUMNS)


def _too_long(col: str, limit: int):
    return F.count_if(F.char_length(F.col(col)) > limit)


def constraint_violations(table_name: str, df: DataFrame, checks: Mapping[str, object]) -> DataFrame:
    """One row per check with its violation count, from a single aggregation pass."""
    aggs = [expr.alias(name) for name, expr in checks.items()]
    wide = df.agg(*aggs)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(name).alias("check_name"), F.col(name).cast("long").alias("violations")) for name in checks])
    )
    return wide.select(F.lit(table_name).alias("table_name"), stacked.alias("__c")).select(
        "table_name", "__c.check_name", "__c.violations"
    )


def duplicate_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Count of rows whose id occurs more than once (a grouped count, then a sum)."""
    per_id = df.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.count(F.lit(1)).alias("__n"))
    return per_id.agg(F.coalesce(F.sum(F.when(F.col("__n") > 1, F.col("__n"))), F.lit(0)).cast("long").alias("duplicate_id"))


def production_checks(table_name: str, df: DataFrame) -> DataFrame:
    checks = {"null_id": F.count_if(F.col("id").isNull())}
    for col, limit in PRODUCTION_LIMITS.items():
        checks[f"{col}_too_long"] = _too_long(col, limit)
    return _with_duplicates(table_name, df, "id", checks)


def run_event_checks(df: DataFrame) -> DataFrame:
    checks = {
        "null_source_name": F.count_if(F.col("source_name").isNull()),
        "null_status": F.count_if(F.col("status").isNull()),
    }
    for col, limit in RUN_LIMITS.items():
        checks[f"{col}_too_long"] = _too_long(col, limit)
    return constraint_violations("run_events", df, checks)


def issue_checks(df: DataFrame) -> DataFrame:
    checks = {
        "null_source_name": F.count_if(F.col("source_name").isNull()),
        "null_issue_type": F.count_if(F.col("issue_type").isNull()),
    }
    for col, limit in ISSUE_LIMITS.items():
        checks[f"{col}_too_long"] = _too_long(col, limit)
    return _with_duplicates("quality_issues", df, "issue_id", checks)


def _with_duplicates(table_name: str, df: DataFrame, id_col: str, checks: dict) -> DataFrame:
    single = constraint_violations(table_name, df, checks)
    dup = duplicate_ids(df, id_col).select(
        F.lit(table_name).alias("table_name"), F.lit("duplicate_id").alias("check_name"), F.col("duplicate_id").alias("violations")
    )
    return dup.unionByName(single)


def change_summary(current: DataFrame, upcoming: DataFrame) -> DataFrame:
    """Keys (field_name, operator, production_date) inserted, deleted, changed or unchanged
    between the current table and the next load; a key's volume is the sum of its rows."""
    key = ["field_name", "operator", "production_date"]

    def per_key(df: DataFrame, name: str) -> DataFrame:
        agg = df.groupBy(*key).agg(F.sum("volume_m3").alias(name))
        return agg.select(*[F.col(c).alias(f"__{name}_{c}") for c in key], name, F.lit(True).alias(f"__{name}_seen"))

    cur, nxt = per_key(current, "cur"), per_key(upcoming, "nxt")
    cond = None
    for c in key:
        term = F.col(f"__cur_{c}").eqNullSafe(F.col(f"__nxt_{c}"))
        cond = term if cond is None else cond & term
    both = cur.join(nxt, cond, "full_outer")
    kind = (
        F.when(F.col("__cur_seen").isNull(), F.lit("inserted"))
        .when(F.col("__nxt_seen").isNull(), F.lit("deleted"))
        .when(~F.col("cur").eqNullSafe(F.col("nxt")), F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    counts = both.groupBy(kind.alias("change_type")).agg(F.count(F.lit(1)).alias("keys"))
    spark = current.sparkSession
    kinds = spark.createDataFrame([("inserted",), ("deleted",), ("changed",), ("unchanged",)], "change_type string")
    return kinds.join(F.broadcast(counts), "change_type", "left").select(
        "change_type", F.coalesce(F.col("keys"), F.lit(0)).cast("long").alias("keys")
    )
