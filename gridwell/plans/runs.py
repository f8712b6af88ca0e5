"""Queries over the run log (``run_events``) and the issue log (``quality_issues``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridwell.functions.expressions import NUMBER_PATTERN, ntz_literal, strip, to_double_or_null
from gridwell.operators import audit as A
from gridwell.operators.sequence import running_total
from gridwell.plans.duckdb_sql import number_sql
from gridwell.sources.tables import read_table

FINISHED = (A.SUCCESS, A.FAILED)


def events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "run_events")


def issues(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "quality_issues")


def current_runs(spark: SparkSession, base: str) -> DataFrame:
    """One current row per run, folded from the append-only log."""
    return A.current_runs(events(spark, base))


def latest_runs(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The ``n`` most recently started runs (null start first), ranked 1..n."""
    top = current_runs(spark, base).orderBy(F.desc_nulls_first("started_at"), F.asc("run_id")).limit(n)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc_nulls_first("started_at"), F.asc("run_id")))
    )
    return ranked.select(
        F.col("rank").cast("int"), "source_name", "status", "rows_loaded", "rows_rejected", "error_rate", "finished_at"
    )


def run_history_by_source(spark: SparkSession, base: str) -> DataFrame:
    """Runs per source by outcome, rows loaded and mean duration."""
    runs = current_runs(spark, base)
    duration = A.seconds_between("finished_at", "started_at")
    return runs.groupBy("source_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == A.SUCCESS).alias("succeeded"),
        F.count_if(F.col("status") == A.FAILED).alias("failed"),
        F.count_if(F.col("status") == A.RUNNING).alias("running"),
        F.sum("rows_loaded").cast("long").alias("rows_loaded"),
        F.avg(duration).alias("mean_duration_s"),
    )


def error_rate_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Monthly rejected share of extracted rows over finished runs, per source."""
    runs = current_runs(spark, base).where(F.col("status").isin(*FINISHED))
    agg = runs.groupBy("source_name", F.trunc(F.to_date("started_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("rows_extracted").cast("long").alias("rows_extracted"),
        F.sum("rows_rejected").cast("long").alias("rows_rejected"),
        F.avg(F.col("error_rate").cast("double")).alias("mean_error_rate"),
    )
    ratio = F.when(F.col("rows_extracted") != 0, F.col("rows_rejected") / F.col("rows_extracted"))
    return agg.select(
        "source_name", "month", "runs", "rows_extracted", "rows_rejected", ratio.alias("reject_ratio"), "mean_error_rate"
    )


def exact_percentiles(values: DataFrame, group: list[str], value: str, percents: dict[str, int]) -> DataFrame:
    """Exact lower percentiles: for each N, the smallest v with at least N% of the group <= v.

    Values are first counted per distinct value (map-side combined); a running count over
    the distinct values is computed in blocks (one block per whole unit of the value), so no
    group is sorted in a single task.  N% is compared in integers: count * 100 >= N * n.
    """
    counted = values.groupBy(*group, value).agg(F.count(F.lit(1)).alias("__c"))
    counted = counted.withColumn("__blk", F.floor(F.col(value)).cast("long"))
    cum = running_total(counted, group, ["__blk"], [value], F.col("__c"), "__cum")
    totals = counted.groupBy(*group).agg(F.sum("__c").alias("__n"))
    joined = cum.join(totals, group)
    aggs = [
        F.min(F.when(F.col("__cum") * 100 >= F.col("__n") * pct, F.col(value))).alias(name)
        for name, pct in percents.items()
    ]
    return joined.groupBy(*group).agg(*aggs)


def run_duration_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Median and 95th percentile run duration (seconds) per source and final status."""
    runs = current_runs(spark, base).where(F.col("started_at").isNotNull() & F.col("finished_at").isNotNull())
    durations = runs.select("source_name", "status", A.seconds_between("finished_at", "started_at").alias("duration_s"))
    basic = durations.groupBy("source_name", "status").agg(
        F.count(F.lit(1)).alias("runs"), F.max("duration_s").alias("max_s")
    )
    pct = exact_percentiles(durations, ["source_name", "status"], "duration_s", {"p50_s": 50, "p95_s": 95})
    return basic.join(pct, ["source_name", "status"]).select("source_name", "status", "runs", "p50_s", "p95_s", "max_s")


def stale_running_runs(
    spark: SparkSession, base: str, clock: dt.datetime | None = None, hours: float = 6.0
) -> DataFrame:
    """Runs still ``running`` that started at least ``hours`` before the clock.

    Without a clock, the report is taken as of the newest event recorded in the log.
    """
    log = events(spark, base)
    runs = A.current_runs(log).where(F.col("status") == A.RUNNING)
    if clock is None:
        clock = log.agg(F.max("recorded_at")).first()[0]
    runs = runs.withColumn("__t", ntz_literal(clock))
    open_h = A.seconds_between("__t", "started_at") / F.lit(3600.0)
    return runs.where(F.col("started_at").isNotNull() & (open_h >= F.lit(hours))).select(
        "run_id", "source_name", "started_at", open_h.alias("hours_open")
    )


def retry_pairs(spark: SparkSession, base: str, horizon_s: int = 600) -> DataFrame:
    """Failed runs paired with the retry that started within ten minutes of the failure."""
    return A.retry_pairs(current_runs(spark, base), horizon_s)


def rerun_history(spark: SparkSession, base: str) -> DataFrame:
    """Each chain of failed runs with the run that resumed the source, and the time lost."""
    return A.rerun_chains(current_runs(spark, base))


def issues_vs_run_counts(spark: SparkSession, base: str) -> DataFrame:
    """Finished runs whose rejected count differs from the distinct rows logged as issues."""
    runs = current_runs(spark, base).where(F.col("status").isin(*FINISHED))
    logged = (
        issues(spark, base)
        .where(F.col("pipeline_run_id").isNotNull())
        .groupBy(F.col("pipeline_run_id").alias("run_id"))
        .agg(F.countDistinct("row_identifier").alias("logged_rows"), F.count(F.lit(1)).alias("issue_rows"))
    )
    joined = runs.join(logged, "run_id", "left").select(
        "run_id",
        "source_name",
        "status",
        "rows_rejected",
        F.coalesce(F.col("logged_rows"), F.lit(0)).cast("long").alias("logged_rows"),
        F.coalesce(F.col("issue_rows"), F.lit(0)).cast("long").alias("issue_rows"),
    )
    return joined.where(F.col("logged_rows") != F.col("rows_rejected"))


# Bare non-finite number tokens (written by some JSON encoders) read as JSON null. Whole string
# literals are matched first, so that nothing inside a text changes.
_BARE_NON_FINITE = r'\G((?:[^"NI-]++|"(?:[^"\\]++|\\.)*+"|-(?!Infinity))*+)(?:-?Infinity|NaN)'
DETAIL_TEXT_FIELDS = ("field_name", "operator", "production_date", "validation_errors")


def detail_fields(issue_log: DataFrame) -> DataFrame:
    """The rejected record inside each issue's JSON detail, as typed columns."""
    parsed = issue_log.select(
        "issue_id", F.try_parse_json(F.regexp_replace("issue_detail", _BARE_NON_FINITE, "$1null")).alias("__v")
    )
    is_object = F.coalesce(F.expr("schema_of_variant(__v)").startswith("OBJECT"), F.lit(False))

    def kind(name: str):
        return F.expr(f"schema_of_variant(variant_get(__v, '$.{name}', 'variant'))")

    text = {
        name: F.when(is_object & (kind(name) == "STRING"), F.expr(f"variant_get(__v, '$.{name}', 'string')"))
        for name in DETAIL_TEXT_FIELDS
    }
    vol_kind = kind("volume_m3")
    vol_text = strip(F.expr("variant_get(__v, '$.volume_m3', 'string')"))
    numeric_kind = vol_kind.rlike(r"^(DOUBLE|FLOAT|DECIMAL.*|BIGINT|INT|SMALLINT|TINYINT)$")
    volume = (
        F.when(is_object & numeric_kind, to_double_or_null(F.expr("try_variant_get(__v, '$.volume_m3', 'double')")))
        .when(is_object & (vol_kind == "STRING") & vol_text.rlike(NUMBER_PATTERN), to_double_or_null(vol_text.try_cast("double")))
    )
    return parsed.select(
        "issue_id",
        text["field_name"].alias("field_name"),
        text["operator"].alias("operator"),
        text["production_date"].alias("production_date"),
        volume.alias("volume_m3"),
        text["validation_errors"].alias("validation_errors"),
    )


def issue_detail_fields(spark: SparkSession, base: str) -> DataFrame:
    """Rejected records unpacked from the issue log for drill-down."""
    return detail_fields(issues(spark, base))


def issues_by_field_name(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """Top ``n`` categories by logged issues (ties by name), ranked."""
    counts = (
        issue_detail_fields(spark, base)
        .where(F.col("field_name").isNotNull())
        .groupBy("field_name")
        .agg(F.count(F.lit(1)).alias("issues"))
    )
    order = [F.desc("issues"), F.asc("field_name")]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "field_name", "issues")


def orphan_issues(spark: SparkSession, base: str) -> DataFrame:
    """Issues pointing to a run absent from the run log."""
    return A.orphan_issues(issues(spark, base), events(spark, base)).select("issue_id", "pipeline_run_id", "source_name")


def late_event_report(spark: SparkSession, base: str) -> DataFrame:
    """How late run events reach the log, per source and month."""
    return A.late_events(events(spark, base))


# ---------------------------------------------------------------- oracle SQL (DuckDB)
# DuckDB statements of what the queries above return, used by the tests as an oracle, over the stored tables
# registered as views under their own names.

CURRENT_RUNS_SQL = """
WITH f AS (
  SELECT run_id, min(source_name) AS source_name,
         min(event_at) FILTER (WHERE seq = 0) AS started_at,
         arg_max({'event_at': event_at, 'status': status, 'rows_extracted': rows_extracted,
                  'rows_loaded': rows_loaded, 'rows_rejected': rows_rejected, 'error_rate': error_rate,
                  'error_message': error_message}, event_at) FILTER (WHERE seq = 1) AS fin
  FROM run_events GROUP BY run_id)
SELECT run_id, source_name, started_at, fin.event_at AS finished_at,
       coalesce(fin.status, 'running') AS status,
       coalesce(fin.rows_extracted, 0) AS rows_extracted, coalesce(fin.rows_loaded, 0) AS rows_loaded,
       coalesce(fin.rows_rejected, 0) AS rows_rejected,
       coalesce(fin.error_rate, CAST(0 AS DECIMAL(8, 4))) AS error_rate, fin.error_message AS error_message
FROM f
"""

LATEST_RUNS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY started_at DESC NULLS FIRST, run_id) AS INTEGER) AS rank,
       source_name, status, rows_loaded, rows_rejected, error_rate, finished_at
FROM ({CURRENT_RUNS_SQL})
ORDER BY started_at DESC NULLS FIRST, run_id LIMIT 10
"""

_DURATION = "(epoch_us(finished_at) - epoch_us(started_at)) / 1e6"

RUN_HISTORY_BY_SOURCE_SQL = f"""
SELECT source_name, count(*) AS runs,
       count(*) FILTER (WHERE status = 'success') AS succeeded,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status = 'running') AS running,
       CAST(sum(rows_loaded) AS BIGINT) AS rows_loaded,
       avg({_DURATION}) AS mean_duration_s
FROM ({CURRENT_RUNS_SQL}) GROUP BY source_name
"""

ERROR_RATE_BY_MONTH_SQL = f"""
SELECT source_name, CAST(date_trunc('month', started_at) AS DATE) AS month, count(*) AS runs,
       CAST(sum(rows_extracted) AS BIGINT) AS rows_extracted, CAST(sum(rows_rejected) AS BIGINT) AS rows_rejected,
       CASE WHEN sum(rows_extracted) <> 0 THEN sum(rows_rejected) / sum(rows_extracted) END AS reject_ratio,
       avg(CAST(error_rate AS DOUBLE)) AS mean_error_rate
FROM ({CURRENT_RUNS_SQL}) WHERE status IN ('success', 'failed') GROUP BY ALL
"""

RUN_DURATION_PERCENTILES_SQL = f"""
SELECT source_name, status, count(*) AS runs,
       quantile_disc(d, 0.5) AS p50_s, quantile_disc(d, 0.95) AS p95_s, max(d) AS max_s
FROM (SELECT source_name, status, {_DURATION} AS d FROM ({CURRENT_RUNS_SQL})
      WHERE started_at IS NOT NULL AND finished_at IS NOT NULL)
GROUP BY ALL
"""

STALE_RUNNING_RUNS_SQL = f"""
WITH t AS (SELECT max(recorded_at) AS now FROM run_events)
SELECT run_id, source_name, started_at, (epoch_us(t.now) - epoch_us(started_at)) / 3.6e9 AS hours_open
FROM ({CURRENT_RUNS_SQL}), t
WHERE status = 'running' AND started_at IS NOT NULL AND (epoch_us(t.now) - epoch_us(started_at)) / 3.6e9 >= 6
"""

RETRY_PAIRS_SQL = f"""
WITH r AS ({CURRENT_RUNS_SQL}),
c AS (
  SELECT f.run_id AS failed_run_id, f.source_name, f.finished_at, n.run_id AS retry_run_id, n.status AS retry_status,
         n.started_at AS retry_started_at,
         row_number() OVER (PARTITION BY f.run_id ORDER BY n.started_at, n.run_id) AS k
  FROM r f JOIN r n ON f.source_name = n.source_name AND n.run_id <> f.run_id
   AND n.started_at >= f.finished_at AND n.started_at <= f.finished_at + INTERVAL 10 MINUTE
  WHERE f.status = 'failed' AND f.finished_at IS NOT NULL)
SELECT failed_run_id, source_name, retry_run_id, retry_status,
       (epoch_us(retry_started_at) - epoch_us(finished_at)) / 1e6 AS gap_s
FROM c WHERE k = 1
"""

RERUN_HISTORY_SQL = f"""
WITH r AS (SELECT *, count(*) FILTER (WHERE status = 'success') OVER (PARTITION BY source_name ORDER BY started_at, run_id) AS done
           FROM ({CURRENT_RUNS_SQL}) WHERE status IN ('success', 'failed') AND started_at IS NOT NULL),
c AS (SELECT source_name, done, min({{'at': started_at, 'id': run_id}}) AS first, count(*) AS n
      FROM r WHERE status = 'failed' GROUP BY source_name, done)
SELECT c.source_name, c.first.id AS first_run_id, c.first.at AS first_started_at, n AS failed_runs,
       s.run_id AS resumed_run_id, s.started_at AS resumed_at,
       (epoch_us(s.started_at) - epoch_us(c.first.at)) / 1e6 AS lost_s
FROM c LEFT JOIN r s ON s.source_name = c.source_name AND s.status = 'success' AND s.done = c.done + 1
"""

ISSUES_VS_RUN_COUNTS_SQL = f"""
WITH r AS ({CURRENT_RUNS_SQL}),
i AS (SELECT pipeline_run_id, count(DISTINCT row_identifier) AS logged_rows, count(*) AS issue_rows
      FROM quality_issues WHERE pipeline_run_id IS NOT NULL GROUP BY pipeline_run_id)
SELECT r.run_id, r.source_name, r.status, r.rows_rejected,
       coalesce(i.logged_rows, 0) AS logged_rows, coalesce(i.issue_rows, 0) AS issue_rows
FROM r LEFT JOIN i ON r.run_id = i.pipeline_run_id
WHERE r.status IN ('success', 'failed') AND coalesce(i.logged_rows, 0) <> r.rows_rejected
"""

ORPHAN_ISSUES_SQL = """
SELECT issue_id, pipeline_run_id, source_name FROM quality_issues q
WHERE pipeline_run_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM run_events e WHERE e.run_id = q.pipeline_run_id)
"""

LATE_EVENT_REPORT_SQL = """
SELECT source_name, CAST(date_trunc('month', event_at) AS DATE) AS month, count(*) AS events,
       count(*) FILTER (WHERE (epoch_us(recorded_at) - epoch_us(event_at)) / 3.6e9 > 1) AS late_events,
       max((epoch_us(recorded_at) - epoch_us(event_at)) / 3.6e9) AS max_lag_h
FROM (SELECT DISTINCT * FROM run_events) GROUP BY ALL
"""

_DETAIL_JSON = (
    "CASE WHEN json_valid(d) AND json_type(d) = 'OBJECT' THEN CAST(d AS JSON) END"
)
_NUMERIC_JSON_TYPES = "('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT', 'UHUGEINT', 'INTEGER')"

ISSUE_DETAIL_FIELDS_SQL = f"""
WITH p AS (
  SELECT issue_id,
         regexp_replace(issue_detail, '([:\\[,][ \\t\\n\\r]*)(-?Infinity|NaN)([ \\t\\n\\r]*[,}}\\]])', '\\1null\\3', 'g') AS d
  FROM quality_issues),
j AS (SELECT issue_id, {_DETAIL_JSON} AS j FROM p)
SELECT issue_id,
  CASE WHEN json_type(j, '$.field_name') = 'VARCHAR' THEN json_extract_string(j, '$.field_name') END AS field_name,
  CASE WHEN json_type(j, '$.operator') = 'VARCHAR' THEN json_extract_string(j, '$.operator') END AS operator,
  CASE WHEN json_type(j, '$.production_date') = 'VARCHAR' THEN json_extract_string(j, '$.production_date') END AS production_date,
  CASE WHEN json_type(j, '$.volume_m3') IN {_NUMERIC_JSON_TYPES}
       THEN CASE WHEN isfinite(CAST(json_extract(j, '$.volume_m3') AS DOUBLE)) THEN CAST(json_extract(j, '$.volume_m3') AS DOUBLE) END
       WHEN json_type(j, '$.volume_m3') = 'VARCHAR' THEN {number_sql("json_extract_string(j, '$.volume_m3')")} END AS volume_m3,
  CASE WHEN json_type(j, '$.validation_errors') = 'VARCHAR' THEN json_extract_string(j, '$.validation_errors') END AS validation_errors
FROM j
"""

ISSUES_BY_FIELD_NAME_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, field_name) AS INTEGER) AS rank, field_name, count(*) AS issues
FROM ({ISSUE_DETAIL_FIELDS_SQL}) WHERE field_name IS NOT NULL
GROUP BY field_name ORDER BY count(*) DESC, field_name LIMIT 20
"""
