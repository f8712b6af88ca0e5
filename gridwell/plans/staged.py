"""Queries over submitted flat records (``staged_records``): validation and quarantine views."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridwell.functions.expressions import ntz_literal, strip
from gridwell.operators import validate as V
from gridwell.plans.duckdb_sql import blank_sql, number_sql, strip_sql
from gridwell.sources.tables import read_table, spread

STAGED_COLUMNS = (
    "workbook",
    "row_id",
    "source_name",
    "field_name",
    "operator",
    "production_date",
    "volume_m3",
    "received_at",
    "note",
)


def staged(spark: SparkSession, base: str) -> DataFrame:
    """Submitted records; parsing every row is CPU-bound, so small tables are spread."""
    return spread(read_table(spark, base, "staged_records"))


def tagged(spark: SparkSession, base: str) -> DataFrame:
    """Every submitted record with its list of failed rules; each source is one scope."""
    return V.tag(staged(spark, base))


def _rule(rule: str):
    def query(spark: SparkSession, base: str) -> DataFrame:
        return V.rule_failures(staged(spark, base), rule)

    query.__name__ = rule
    query.__doc__ = f"Submitted records failing the {rule} rule, with the raw value checked."
    return query


missing_field_name = _rule(V.MISSING_FIELD_NAME)
missing_operator = _rule(V.MISSING_OPERATOR)
invalid_volume = _rule(V.INVALID_VOLUME)
negative_volume = _rule(V.NEGATIVE_VOLUME)
invalid_production_date = _rule(V.INVALID_PRODUCTION_DATE)
invalid_production_year = _rule(V.INVALID_PRODUCTION_YEAR)


def duplicate_record(spark: SparkSession, base: str) -> DataFrame:
    """Every submitted record whose raw key is shared with another record of its source."""
    flagged = V.duplicate_group_size(staged(spark, base))
    return flagged.where(F.col("group_size").isNotNull()).select(
        "workbook", "row_id", "source_name", "field_name", "operator", "production_date", "group_size"
    )


def tag_errors(spark: SparkSession, base: str) -> DataFrame:
    """Failed rules per failing record, in rule order."""
    return tagged(spark, base).where(F.size("errors") > 0).select("workbook", "row_id", "source_name", "errors")


def valid_records(spark: SparkSession, base: str) -> DataFrame:
    """Records passing every rule, with volume and date typed."""
    return V.valid_rows(tagged(spark, base)).select(*STAGED_COLUMNS)


def rejected_records(spark: SparkSession, base: str) -> DataFrame:
    """Quarantined records: raw input plus the ';'-joined error list."""
    return V.rejected_rows(tagged(spark, base)).select(*STAGED_COLUMNS, "validation_errors")


def source_run_ids(run_ids: dict[str, str] | None, nonce: str) -> Column:
    """Run id per source: the given ones, else a UUID-shaped id derived from source and nonce."""
    derived = F.md5(F.concat(F.col("source_name"), F.lit("|" + nonce)))
    as_uuid = F.concat_ws(
        "-",
        derived.substr(1, 8),
        derived.substr(9, 4),
        derived.substr(13, 4),
        derived.substr(17, 4),
        derived.substr(21, 12),
    )
    if not run_ids:
        return as_uuid
    chosen = None
    for source, run_id in run_ids.items():
        cond = F.col("source_name") == source
        chosen = F.when(cond, F.lit(run_id)) if chosen is None else chosen.when(cond, F.lit(run_id))
    return chosen.otherwise(as_uuid)


def explode_issues(
    spark: SparkSession,
    base: str,
    run_ids: dict[str, str] | None = None,
    clock: dt.datetime | None = None,
) -> DataFrame:
    """One issue row per quarantined record and error type, with the record as JSON."""
    rejected = V.rejected_rows(tagged(spark, base)).select(*STAGED_COLUMNS, "validation_errors")
    at = clock or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    run_id = source_run_ids(run_ids, uuid.uuid4().hex)
    return V.issue_rows(rejected, run_id, ntz_literal(at))


def errors_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Failures per source and rule."""
    return V.errors_by_type(tagged(spark, base))


def validation_summary(spark: SparkSession, base: str) -> DataFrame:
    """Input, valid and rejected counts and the error rate per source."""
    return V.summary(tagged(spark, base)).select(
        "source_name", "rows_extracted", "rows_valid", "rows_rejected", "error_rate"
    )


FEED_WITHOUT = ("operator", "volume_m3")


def missing_required_columns(spark: SparkSession, base: str) -> DataFrame:
    """Summary of a feed lacking required columns (operator and volume_m3 removed)."""
    feed = staged(spark, base).drop(*FEED_WITHOUT)
    _rejected, summary = V.reject_whole_feed(feed, V.missing_columns(feed))
    return summary


def preview_records(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """First ``n`` valid and first ``n`` rejected records of each source in input order.

    ``row_number() <= n`` lets Spark keep only the top ``n`` per group on each task before the
    shuffle, so a large source ships a handful of rows.
    """
    t = tagged(spark, base)
    both = t.select(
        "source_name",
        F.when(F.size("errors") == 0, F.lit("valid")).otherwise(F.lit("rejected")).alias("kind"),
        "workbook",
        "row_id",
    )
    w = Window.partitionBy("source_name", "kind").orderBy("workbook", "row_id")
    return (
        both.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("source_name", "kind", F.col("rank").cast("int"), "workbook", "row_id")
    )


def drop_exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Exactly repeated records collapsed to the copy with the smallest (workbook, row_id)."""
    cols = ["source_name", "field_name", "operator", "production_date", "volume_m3"]
    groups = staged(spark, base).groupBy(*cols).agg(
        F.min(F.struct("workbook", "row_id")).alias("__first"), F.count(F.lit(1)).alias("copies")
    )
    return groups.select(
        F.col("__first.workbook").alias("workbook"), F.col("__first.row_id").alias("row_id"), *cols, "copies"
    )


def rejects_by_file(spark: SparkSession, base: str) -> DataFrame:
    """Submitted files by rejected records, with the error most of their rows fail."""
    t = tagged(spark, base)
    per_file = t.groupBy("workbook", "source_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.size("errors") > 0).alias("rejected")
    )
    order = F.array_position(F.array(*[F.lit(r) for r in V.RULE_ORDER]), F.col("issue_type"))
    per_type = (
        t.where(F.size("errors") > 0)
        .select("workbook", F.explode("errors").alias("issue_type"))
        .groupBy("workbook", "issue_type")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    top = per_type.groupBy("workbook").agg(
        F.max(F.struct(F.col("n"), (-order).alias("o"), F.col("issue_type"))).alias("__top")
    )
    return per_file.join(top, "workbook", "left").select(
        "workbook",
        "source_name",
        "rows",
        "rejected",
        (F.col("rejected") / F.col("rows")).cast("double").alias("reject_ratio"),
        F.col("__top.issue_type").alias("top_error"),
    )


def approx_distinct_fields(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct field names per source and production year (HyperLogLog++)."""
    s = staged(spark, base)
    date = V.parsed_date(s)
    return (
        s.where(F.col("field_name").isNotNull() & date.isNotNull())
        .groupBy("source_name", F.year(date).alias("production_year"))
        .agg(F.approx_count_distinct("field_name", rsd).cast("double").alias("distinct_fields"))
    )


def approx_volume_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of valid volumes per source."""
    q = F.percentile_approx("volume_m3", [0.5, 0.95, 0.99], accuracy)
    return (
        valid_records(spark, base)
        .groupBy("source_name")
        .agg(q.alias("__q"))
        .select("source_name", F.col("__q")[0].alias("q50"), F.col("__q")[1].alias("q95"), F.col("__q")[2].alias("q99"))
    )


def staged_monthly_volume(spark: SparkSession, base: str) -> DataFrame:
    """Valid submitted volume per source, operator and month."""
    v = valid_records(spark, base)
    return v.groupBy(
        "source_name", strip("operator").alias("operator"), F.trunc("production_date", "month").alias("month")
    ).agg(F.count(F.lit(1)).alias("records"), F.sum("volume_m3").alias("total_volume_m3"))


# ---------------------------------------------------------------- oracle SQL (DuckDB)
# DuckDB statements of what the queries above return, used by the tests as an oracle, over the stored tables
# registered as views under their own names.  White space follows Python's str.isspace.

_NUM = number_sql("volume_m3")
_DATE = (
    "(CASE WHEN regexp_full_match(production_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(production_date, '%Y-%m-%d') AS DATE)"
    " WHEN regexp_full_match(production_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(production_date, '%Y-%m-%d %H:%M:%S') AS DATE)"
    " WHEN regexp_full_match(production_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(production_date, '%m/%d/%Y') AS DATE) END)"
)

_STAGED_CHECKS_SQL = f"""
SELECT s.*,
  {blank_sql('field_name')} AS f_missing_field_name,
  {blank_sql('operator')} AS f_missing_operator,
  {_NUM} IS NULL AS f_invalid_volume,
  coalesce({_NUM} < 0, false) AS f_negative_volume,
  {_DATE} IS NULL AS f_invalid_production_date,
  coalesce(year({_DATE}) NOT BETWEEN 1900 AND 2100, false) AS f_invalid_production_year,
  count(*) OVER (PARTITION BY source_name, field_name, operator, production_date) > 1 AS f_duplicate_record,
  {_NUM} AS parsed_volume,
  {_DATE} AS parsed_date
FROM staged_records s
"""

_ERRORS = (
    "list_filter(["
    "CASE WHEN f_missing_field_name THEN 'missing_field_name' END, "
    "CASE WHEN f_missing_operator THEN 'missing_operator' END, "
    "CASE WHEN f_invalid_volume THEN 'invalid_volume' END, "
    "CASE WHEN f_negative_volume THEN 'negative_volume' END, "
    "CASE WHEN f_invalid_production_date THEN 'invalid_production_date' END, "
    "CASE WHEN f_invalid_production_year THEN 'invalid_production_year' END, "
    "CASE WHEN f_duplicate_record THEN 'duplicate_record' END], lambda x: x IS NOT NULL)"
)


def _rule_sql(flag: str, column: str) -> str:
    return f"WITH c AS ({_STAGED_CHECKS_SQL}) SELECT workbook, row_id, source_name, {column} AS value FROM c WHERE f_{flag}"


MISSING_FIELD_NAME_SQL = _rule_sql("missing_field_name", "field_name")
MISSING_OPERATOR_SQL = _rule_sql("missing_operator", "operator")
INVALID_VOLUME_SQL = _rule_sql("invalid_volume", "volume_m3")
NEGATIVE_VOLUME_SQL = _rule_sql("negative_volume", "volume_m3")
INVALID_PRODUCTION_DATE_SQL = _rule_sql("invalid_production_date", "production_date")
INVALID_PRODUCTION_YEAR_SQL = _rule_sql("invalid_production_year", "production_date")

DUPLICATE_RECORD_SQL = """
SELECT workbook, row_id, source_name, field_name, operator, production_date,
       count(*) OVER (PARTITION BY source_name, field_name, operator, production_date) AS group_size
FROM staged_records
QUALIFY group_size > 1
"""

ROW_ERRORS_SQL = f"WITH c AS ({_STAGED_CHECKS_SQL}) SELECT *, {_ERRORS} AS errors FROM c"

TAG_ERRORS_SQL = f"SELECT workbook, row_id, source_name, errors FROM ({ROW_ERRORS_SQL}) WHERE len(errors) > 0"

VALID_RECORDS_SQL = f"""
SELECT workbook, row_id, source_name, field_name, operator, parsed_date AS production_date,
       parsed_volume AS volume_m3, received_at, note
FROM ({ROW_ERRORS_SQL}) WHERE len(errors) = 0
"""

REJECTED_RECORDS_SQL = f"""
SELECT workbook, row_id, source_name, field_name, operator, production_date, volume_m3, received_at, note,
       array_to_string(errors, ';') AS validation_errors
FROM ({ROW_ERRORS_SQL}) WHERE len(errors) > 0
"""

ERRORS_BY_TYPE_SQL = f"""
SELECT source_name, issue_type, count(*) AS failures
FROM (SELECT source_name, unnest(errors) AS issue_type FROM ({ROW_ERRORS_SQL}))
GROUP BY ALL
"""

VALIDATION_SUMMARY_SQL = f"""
SELECT source_name, count(*) AS rows_extracted,
       count(*) FILTER (WHERE len(errors) = 0) AS rows_valid,
       count(*) FILTER (WHERE len(errors) > 0) AS rows_rejected,
       CAST(round_even(CAST(CAST(count(*) FILTER (WHERE len(errors) > 0) AS DOUBLE) / count(*) AS DECIMAL(38, 30)), 4) AS DOUBLE) AS error_rate
FROM ({ROW_ERRORS_SQL}) GROUP BY source_name
"""

MISSING_REQUIRED_COLUMNS_SQL = """
SELECT source_name, count(*) AS rows_extracted, CAST(0 AS BIGINT) AS rows_valid, count(*) AS rows_rejected,
       CASE WHEN count(*) > 0 THEN 1.0 ELSE 0.0 END AS error_rate,
       MAP {'missing_required_columns': CAST(2 AS BIGINT)} AS errors_by_type,
       ['operator', 'volume_m3'] AS missing_columns
FROM staged_records GROUP BY source_name
"""

PREVIEW_RECORDS_SQL = f"""
SELECT source_name, kind, CAST(rank AS INTEGER) AS rank, workbook, row_id FROM (
  SELECT source_name, CASE WHEN len(errors) = 0 THEN 'valid' ELSE 'rejected' END AS kind, workbook, row_id,
         row_number() OVER (PARTITION BY source_name, len(errors) = 0 ORDER BY workbook, row_id) AS rank
  FROM ({ROW_ERRORS_SQL}))
WHERE rank <= 5
"""

DROP_EXACT_DUPLICATES_SQL = """
SELECT m.w AS workbook, m.r AS row_id, source_name, field_name, operator, production_date, volume_m3, copies FROM (
  SELECT min({'w': workbook, 'r': row_id}) AS m, source_name, field_name, operator, production_date, volume_m3,
         count(*) AS copies
  FROM staged_records GROUP BY source_name, field_name, operator, production_date, volume_m3)
"""

REJECTS_BY_FILE_SQL = f"""
WITH t AS ({ROW_ERRORS_SQL}),
f AS (SELECT workbook, any_value(source_name) AS source_name, count(*) AS rows,
             count(*) FILTER (WHERE len(errors) > 0) AS rejected FROM t GROUP BY workbook),
e AS (SELECT workbook, issue_type, count(*) AS n FROM (SELECT workbook, unnest(errors) AS issue_type FROM t) GROUP BY ALL),
r AS (SELECT workbook, issue_type, row_number() OVER (PARTITION BY workbook ORDER BY n DESC,
        list_position(['missing_field_name','missing_operator','invalid_volume','negative_volume',
                       'invalid_production_date','invalid_production_year','duplicate_record'], issue_type)) AS k FROM e)
SELECT f.workbook, f.source_name, f.rows, f.rejected, f.rejected / f.rows AS reject_ratio, r.issue_type AS top_error
FROM f LEFT JOIN r ON f.workbook = r.workbook AND r.k = 1
"""

STAGED_MONTHLY_VOLUME_SQL = f"""
SELECT source_name, {strip_sql('operator')} AS operator, CAST(date_trunc('month', production_date) AS DATE) AS month,
       count(*) AS records, sum(volume_m3) AS total_volume_m3
FROM ({VALID_RECORDS_SQL}) GROUP BY ALL
"""
