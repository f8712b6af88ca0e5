"""Queries over decoded workbook grids (``sheet_rows``): layout, reshaping and load preview."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwell.operators import reshape as R
from gridwell.operators import validate as V
from gridwell.operators.load import assign_ids as number_loads
from gridwell.operators.load import change_summary, conform_production as conform
from gridwell.plans.duckdb_sql import number_sql, strip_sql
from gridwell.sources.tables import read_table
from gridwell.specs import CRUDE_OIL, NATURAL_GAS, SPECS

RECORD_COLUMNS = ("workbook", "row_id", "field_name", "operator", "production_date", "volume_m3")
DEFAULT_LOAD_CLOCK = dt.datetime(2027, 1, 1)


def grid(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sheet_rows")


def reshaped(spark: SparkSession, base: str) -> R.Reshaped:
    return R.reshape(grid(spark, base))


def locate_table(spark: SparkSession, base: str) -> DataFrame:
    """Title row of each workbook's report sheet (null when no row holds the marker)."""
    return reshaped(spark, base).titles.select("workbook", "source_name", F.col("title_row_idx").cast("int"))


def year_columns(spark: SparkSession, base: str) -> DataFrame:
    """Year columns of each report's header row."""
    return reshaped(spark, base).years.select("workbook", "col_idx", "year", "ordinal")


def slice_section(spark: SparkSession, base: str) -> DataFrame:
    """Data section bounds of each titled report."""
    return reshaped(spark, base).sections


def normalize_labels(spark: SparkSession, base: str) -> DataFrame:
    """Section labels and the category names derived from them."""
    return reshaped(spark, base).labels.select("workbook", "row_idx", "label", "field_name")


def unpivot_years(spark: SparkSession, base: str) -> DataFrame:
    """Numbered yearly records of every report, before cleanup."""
    return reshaped(spark, base).records.select(*RECORD_COLUMNS)


def layout_errors(spark: SparkSession, base: str) -> DataFrame:
    """Layout status of every workbook."""
    return reshaped(spark, base).layout


def layout_status_counts(spark: SparkSession, base: str) -> DataFrame:
    """Workbooks per source and layout status."""
    return layout_errors(spark, base).groupBy("source_name", "status").agg(F.count(F.lit(1)).alias("workbooks"))


def transformed(spark: SparkSession, base: str, spec: ReportSpec) -> DataFrame:
    return R.transform_source(grid(spark, base), spec)


def transform_oil(spark: SparkSession, base: str) -> DataFrame:
    """Clean yearly crude oil records (thousand m3/d converted to m3/d)."""
    return transformed(spark, base, CRUDE_OIL).select(*RECORD_COLUMNS)


def transform_gas(spark: SparkSession, base: str) -> DataFrame:
    """Clean yearly natural gas records (million m3/d converted to m3/d)."""
    return transformed(spark, base, NATURAL_GAS).select(*RECORD_COLUMNS)


def _ok_workbooks(r: R.Reshaped) -> DataFrame:
    return r.layout.where(F.col("status") == R.LAYOUT_OK).select("workbook")


def label_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Category names per source: workbooks using them, label rows, distinct raw spellings."""
    r = reshaped(spark, base)
    labels = r.labels.join(_ok_workbooks(r), "workbook", "left_semi")
    return labels.groupBy("source_name", "field_name").agg(
        F.countDistinct("workbook").alias("workbooks"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("label").alias("spellings"),
    )


def year_coverage_by_workbook(spark: SparkSession, base: str) -> DataFrame:
    """Years each report covers and whether its header has gaps or repeats."""
    years = reshaped(spark, base).years
    agg = years.groupBy("workbook").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("n_columns"),
        F.countDistinct("year").alias("n_years"),
    )
    return agg.select(
        "workbook",
        "first_year",
        "last_year",
        "n_columns",
        "n_years",
        ((F.col("last_year") - F.col("first_year") + 1) > F.col("n_years")).alias("has_gap"),
        (F.col("n_years") < F.col("n_columns")).alias("has_repeat"),
    )


REVISION_SUFFIX = "_rev1"


def revised_workbook_diff(spark: SparkSession, base: str) -> DataFrame:
    """Keys whose yearly volume differs between a re-uploaded revision (``..._rev1.xlsx``)
    and its original, or that only one side holds."""
    grid = read_table(spark, base, "sheet_rows")
    books = grid.select("workbook").distinct()
    revisions = books.where(F.col("workbook").endswith(REVISION_SUFFIX + ".xlsx")).select(
        F.col("workbook").alias("revision"),
        F.regexp_replace("workbook", REVISION_SUFFIX + r"\.xlsx$", ".xlsx").alias("original"),
    )
    pairs = revisions.join(books.withColumnRenamed("workbook", "original"), "original")
    sides = pairs.select("*", F.explode(F.array("original", "revision")).alias("workbook"))
    # Volumes have two decimals; summed as such, equal sides stay equal in any order.
    volume = F.col("volume_m3").cast("decimal(38,2)")
    side = lambda name: F.sum(F.when(F.col("workbook") == F.col(name), volume)).cast("double")
    both = R.reshape(grid.join(sides.select("workbook").distinct(), "workbook", "left_semi")).records.join(sides, "workbook")
    both = both.groupBy("original", "revision", "field_name", "production_date").agg(
        side("original").alias("old_volume"), side("revision").alias("new_volume")
    )
    return both.where(~F.col("old_volume").eqNullSafe(F.col("new_volume")))


def total_row_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Each report's Total row against the sum of its other rows, per workbook and year.

    Records are summed before unusable workbooks are left out, so that no task gets all records of
    a very large workbook.
    """
    r = reshaped(spark, base)
    is_total = F.col("field_name") == "TOTAL"
    agg = r.records.groupBy("workbook", "production_date").agg(
        F.sum(F.when(is_total, F.col("volume_m3"))).alias("total_volume"),
        F.sum(F.when(~is_total, F.col("volume_m3"))).alias("parts_volume"),
    )
    usable = agg.join(_ok_workbooks(r), "workbook", "left_semi")
    return usable.withColumn("difference", F.col("total_volume") - F.col("parts_volume"))


def _both_sources(spark: SparkSession, base: str) -> DataFrame:
    """Clean records of both sources, whose grids are reshaped together."""
    return R.clean_records(reshaped(spark, base).records)


def cross_workbook_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Record keys claimed by two or more clean records of one source."""
    records = _both_sources(spark, base)
    return (
        records.groupBy("source_name", "field_name", "production_date")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.countDistinct("workbook").alias("n_workbooks"),
            F.countDistinct("volume_m3").alias("n_volumes"),
        )
        .where(F.col("n_records") >= 2)
    )


def workbook_profile(spark: SparkSession, base: str) -> DataFrame:
    """Rows, last row position and width of every decoded sheet."""
    return grid(spark, base).groupBy("workbook", "sheet").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max("row_idx").cast("int").alias("last_row_idx"),
        F.coalesce(F.max(F.size("cells")), F.lit(0)).cast("int").alias("n_columns"),
    )


def conformed(records: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Valid records of whole sources in storage types."""
    return conform(V.sole_valid_records(records), loaded_at, R.spec_value(SPECS, "province"))


def conform_production(spark: SparkSession, base: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Valid oil and gas records cast to storage types, stamped with province and load time."""
    return conformed(_both_sources(spark, base), loaded_at or DEFAULT_LOAD_CLOCK)


def assign_ids(spark: SparkSession, base: str) -> DataFrame:
    """Insert-order ids 1..n per source for the next load."""
    return number_loads(conform_production(spark, base)).select("source_name", "workbook", "row_id", "id")


def validate_records(spark: SparkSession, base: str) -> DataFrame:
    """Dry run of the load's validation: per report source, records after reshaping, how many
    would load, how many the duplicate rule would reject, the error rate and errors by type."""
    summary = V.summary_with_types(V.tag(_both_sources(spark, base)))
    return summary.select("source_name", "rows_extracted", "rows_valid", "rows_rejected", "error_rate", "errors_by_type")


def refresh_change_summary(spark: SparkSession, base: str) -> DataFrame:
    """What the next crude oil refresh would insert, delete, change and keep."""
    current = read_table(spark, base, "oil_production")
    upcoming = conformed(R.transform_source(grid(spark, base), CRUDE_OIL), DEFAULT_LOAD_CLOCK)
    return change_summary(current, upcoming)



# ---------------------------------------------------------------- oracle SQL (DuckDB)
# DuckDB statements of what the queries above return, used by the tests as an oracle, over the stored tables
# registered as views under their own names.  DuckDB lists are 1-based.

_SPEC = {
    "marker": "CASE source_name WHEN 'crude_oil' THEN 'Table S4.1' WHEN 'natural_gas' THEN 'Table S5.1' END",
    "stop": "CASE source_name WHEN 'crude_oil' THEN 'number of wells placed on production' "
    "WHEN 'natural_gas' THEN 'number of new wells placed on production' END",
    "mult": "CASE source_name WHEN 'crude_oil' THEN 1000.0 WHEN 'natural_gas' THEN 1000000.0 END",
}
_REPORT_ROWS = "(SELECT * FROM sheet_rows WHERE sheet = 'Tables' AND source_name IN ('crude_oil', 'natural_gas'))"

LOCATE_TABLE_SQL = f"""
SELECT workbook, source_name,
       CAST(min(row_idx) FILTER (WHERE contains(array_to_string(list_transform(cells, lambda c: coalesce(c.text, 'nan')), ' '),
                                                {_SPEC['marker']})) AS INTEGER) AS title_row_idx
FROM {_REPORT_ROWS} GROUP BY workbook, source_name
"""

_HEADER_INT = (
    "CASE WHEN c IS NULL THEN NULL "
    "WHEN c.num IS NOT NULL THEN CASE WHEN isfinite(c.num) THEN TRY_CAST(trunc(c.num) AS BIGINT) END "
    f"WHEN regexp_full_match({strip_sql('c.text')}, '[+-]?[0-9]+') THEN TRY_CAST({strip_sql('c.text')} AS BIGINT) END"
)

YEAR_COLUMNS_SQL = f"""
WITH t AS ({LOCATE_TABLE_SQL}),
h AS (SELECT s.workbook, s.cells FROM t JOIN {_REPORT_ROWS} s ON s.workbook = t.workbook AND s.row_idx = t.title_row_idx + 1),
c AS (SELECT workbook, unnest(range(0, len(cells))) AS col_idx, unnest(cells) AS c FROM h WHERE len(cells) > 0),
n AS (SELECT workbook, col_idx, {_HEADER_INT} AS n FROM c),
b AS (SELECT workbook, min(col_idx) FILTER (WHERE n BETWEEN 1900 AND 2100) AS first FROM n GROUP BY workbook),
e AS (SELECT n.workbook, b.first, min(n.col_idx) FILTER (WHERE n.col_idx > b.first AND n.n IS NULL) AS stop
      FROM n JOIN b ON n.workbook = b.workbook GROUP BY n.workbook, b.first)
SELECT n.workbook, CAST(n.col_idx AS INTEGER) AS col_idx, CAST(n.n AS INTEGER) AS year,
       CAST(row_number() OVER (PARTITION BY n.workbook ORDER BY n.col_idx) AS INTEGER) AS ordinal
FROM n JOIN e ON n.workbook = e.workbook
WHERE n.n BETWEEN 1900 AND 2100 AND n.col_idx >= e.first AND (e.stop IS NULL OR n.col_idx < e.stop)
"""

SLICE_SECTION_SQL = f"""
WITH t AS ({LOCATE_TABLE_SQL})
SELECT t.workbook, CAST(t.title_row_idx + 3 AS INTEGER) AS section_start,
       CAST(min(s.row_idx) FILTER (WHERE s.cells[1] IS NOT NULL
            AND starts_with(lower({strip_sql('s.cells[1].text')}), {_SPEC['stop'].replace('source_name', 't.source_name')})) AS INTEGER) AS section_end
FROM t LEFT JOIN {_REPORT_ROWS} s ON s.workbook = t.workbook AND s.row_idx >= t.title_row_idx + 3
WHERE t.title_row_idx IS NOT NULL
GROUP BY t.workbook, t.title_row_idx
"""

_CLEAN = strip_sql(f"replace(replace({strip_sql('label')}, chr(8195), ''), chr(160), '')")

_LABEL_ROWS_SQL = f"""
SELECT workbook, source_name, row_idx, label, cells,
       upper(CASE WHEN source_name = 'natural_gas' AND cl = 'Gasa' THEN 'Gas' ELSE cl END) AS field_name
FROM (
  SELECT s.workbook, s.source_name, s.row_idx, s.cells[1].text AS label, s.cells,
         {_CLEAN.replace('label', 's.cells[1].text')} AS cl
  FROM ({SLICE_SECTION_SQL}) x JOIN {_REPORT_ROWS} s ON s.workbook = x.workbook
   AND s.row_idx >= x.section_start AND (x.section_end IS NULL OR s.row_idx < x.section_end))
WHERE label IS NOT NULL AND cl <> ''
"""

NORMALIZE_LABELS_SQL = f"SELECT workbook, row_idx, label, field_name FROM ({_LABEL_ROWS_SQL})"

_VALUE = (
    "CASE WHEN c IS NULL THEN NULL WHEN c.num IS NOT NULL THEN CASE WHEN isfinite(c.num) THEN c.num END "
    f"ELSE {number_sql('c.text')} END"
)

_RECORDS_SQL = f"""
SELECT workbook, source_name, field_name, row_idx, ordinal, year, value,
       CAST(row_number() OVER (PARTITION BY workbook ORDER BY row_idx, ordinal) - 1 AS BIGINT) AS row_id,
       CAST(round_even(CAST(value * {_SPEC['mult']} AS DECIMAL(38, 12)), 2) AS DOUBLE) AS volume_m3
FROM (
  SELECT l.workbook, l.source_name, l.field_name, l.row_idx, y.ordinal, y.year,
         {_VALUE.replace('c.', 'l.cells[y.col_idx + 1].').replace('c IS NULL', 'l.cells[y.col_idx + 1] IS NULL')} AS value
  FROM ({_LABEL_ROWS_SQL}) l JOIN ({YEAR_COLUMNS_SQL}) y ON l.workbook = y.workbook)
WHERE value IS NOT NULL
"""

UNPIVOT_YEARS_SQL = f"""
SELECT workbook, row_id, field_name, 'AER Summary' AS operator, make_date(year, 1, 1) AS production_date, volume_m3
FROM ({_RECORDS_SQL})
"""

LAYOUT_ERRORS_SQL = f"""
WITH b AS (SELECT workbook, source_name, bool_or(sheet = 'Tables') AS has_sheet FROM sheet_rows
           WHERE source_name IN ('crude_oil', 'natural_gas') GROUP BY workbook, source_name),
t AS ({LOCATE_TABLE_SQL}),
y AS (SELECT workbook, count(*) AS n FROM ({YEAR_COLUMNS_SQL}) GROUP BY workbook),
r AS (SELECT workbook, count(*) AS n FROM ({_RECORDS_SQL}) GROUP BY workbook)
SELECT b.workbook, b.source_name,
       CASE WHEN NOT b.has_sheet THEN 'missing_sheet' WHEN t.title_row_idx IS NULL THEN 'no_title'
            WHEN y.n IS NULL THEN 'no_year_columns' WHEN r.n IS NULL THEN 'no_records' ELSE 'ok' END AS status
FROM b LEFT JOIN t ON b.workbook = t.workbook LEFT JOIN y ON b.workbook = y.workbook LEFT JOIN r ON b.workbook = r.workbook
"""

LAYOUT_STATUS_COUNTS_SQL = f"SELECT source_name, status, count(*) AS workbooks FROM ({LAYOUT_ERRORS_SQL}) GROUP BY ALL"


def _transform_sql(source: str) -> str:
    return f"""
SELECT m.w AS workbook, m.r AS row_id, field_name, operator, production_date, volume_m3 FROM (
  SELECT min({{'w': workbook, 'r': row_id}}) AS m, field_name, operator, production_date, volume_m3 FROM (
    SELECT workbook, row_id, field_name, 'AER Summary' AS operator, make_date(year, 1, 1) AS production_date,
           CASE WHEN volume_m3 = 0 THEN 0.0 ELSE volume_m3 END AS volume_m3
    FROM ({_RECORDS_SQL}) WHERE source_name = '{source}' AND volume_m3 >= 0)
  GROUP BY field_name, operator, production_date, volume_m3)
"""


TRANSFORM_OIL_SQL = _transform_sql("crude_oil")
TRANSFORM_GAS_SQL = _transform_sql("natural_gas")

WORKBOOK_PROFILE_SQL = """
SELECT workbook, sheet, count(*) AS n_rows, CAST(max(row_idx) AS INTEGER) AS last_row_idx,
       CAST(coalesce(max(len(cells)), 0) AS INTEGER) AS n_columns
FROM sheet_rows GROUP BY workbook, sheet
"""

YEAR_COVERAGE_BY_WORKBOOK_SQL = f"""
SELECT workbook, min(year) AS first_year, max(year) AS last_year, count(*) AS n_columns, count(DISTINCT year) AS n_years,
       max(year) - min(year) + 1 > count(DISTINCT year) AS has_gap, count(DISTINCT year) < count(*) AS has_repeat
FROM ({YEAR_COLUMNS_SQL}) GROUP BY workbook
"""

TOTAL_ROW_RECONCILIATION_SQL = f"""
SELECT workbook, make_date(year, 1, 1) AS production_date,
       sum(volume_m3) FILTER (WHERE field_name = 'TOTAL') AS total_volume,
       sum(volume_m3) FILTER (WHERE field_name <> 'TOTAL') AS parts_volume,
       sum(volume_m3) FILTER (WHERE field_name = 'TOTAL') - sum(volume_m3) FILTER (WHERE field_name <> 'TOTAL') AS difference
FROM ({_RECORDS_SQL}) GROUP BY workbook, year
"""

LABEL_CATALOG_SQL = f"""
SELECT source_name, field_name, count(DISTINCT workbook) AS workbooks, count(*) AS rows, count(DISTINCT label) AS spellings
FROM ({_LABEL_ROWS_SQL})
WHERE workbook IN (SELECT workbook FROM ({LAYOUT_ERRORS_SQL}) WHERE status = 'ok')
GROUP BY source_name, field_name
"""

CROSS_WORKBOOK_DUPLICATES_SQL = f"""
SELECT source_name, field_name, production_date, count(*) AS n_records, count(DISTINCT workbook) AS n_workbooks,
       count(DISTINCT volume_m3) AS n_volumes
FROM (SELECT 'crude_oil' AS source_name, * FROM ({TRANSFORM_OIL_SQL})
      UNION ALL SELECT 'natural_gas' AS source_name, * FROM ({TRANSFORM_GAS_SQL}))
GROUP BY ALL HAVING count(*) >= 2
"""

REVISED_WORKBOOK_DIFF_SQL = f"""
WITH s AS (SELECT workbook, field_name, make_date(year, 1, 1) AS production_date, sum(volume_m3::DECIMAL(38, 2))::DOUBLE AS v
           FROM ({_RECORDS_SQL}) GROUP BY ALL),
w AS (SELECT DISTINCT workbook FROM sheet_rows),
p AS (SELECT o.workbook AS original, r.workbook AS revision FROM w o JOIN w r
      ON r.workbook LIKE '%\\_rev1.xlsx' ESCAPE '\\' AND o.workbook = regexp_replace(r.workbook, '_rev1\\.xlsx$', '.xlsx')),
a AS (SELECT p.original, p.revision, s.field_name, s.production_date, s.v FROM p JOIN s ON s.workbook = p.original),
b AS (SELECT p.original, p.revision, s.field_name, s.production_date, s.v FROM p JOIN s ON s.workbook = p.revision)
SELECT coalesce(a.original, b.original) AS original, coalesce(a.revision, b.revision) AS revision,
       coalesce(a.field_name, b.field_name) AS field_name, coalesce(a.production_date, b.production_date) AS production_date,
       a.v AS old_volume, b.v AS new_volume
FROM a FULL OUTER JOIN b ON a.original = b.original AND a.field_name = b.field_name AND a.production_date = b.production_date
WHERE a.v IS DISTINCT FROM b.v
"""

_CONFORMED_SQL = f"""
SELECT source_name, workbook, row_id, field_name, operator, production_date,
       CAST(volume_m3 AS DECIMAL(15, 2)) AS volume_m3, 'AB' AS province, TIMESTAMP '2027-01-01 00:00:00' AS loaded_at
FROM (SELECT 'crude_oil' AS source_name, * FROM ({TRANSFORM_OIL_SQL})
      UNION ALL SELECT 'natural_gas' AS source_name, * FROM ({TRANSFORM_GAS_SQL}))
QUALIFY count(*) OVER (PARTITION BY source_name, field_name, operator, production_date) = 1
"""

CONFORM_PRODUCTION_SQL = _CONFORMED_SQL

ASSIGN_IDS_SQL = f"""
SELECT source_name, workbook, row_id, row_number() OVER (PARTITION BY source_name ORDER BY workbook, row_id) AS id
FROM ({_CONFORMED_SQL})
"""

REFRESH_CHANGE_SUMMARY_SQL = f"""
WITH cur AS (SELECT field_name, operator, production_date, sum(volume_m3) AS v FROM oil_production GROUP BY ALL),
nxt AS (SELECT field_name, operator, production_date, sum(volume_m3) AS v
        FROM ({_CONFORMED_SQL}) WHERE source_name = 'crude_oil' GROUP BY ALL),
j AS (SELECT CASE WHEN c.k IS NULL THEN 'inserted' WHEN n.k IS NULL THEN 'deleted'
                  WHEN c.v IS DISTINCT FROM n.v THEN 'changed' ELSE 'unchanged' END AS change_type
      FROM (SELECT *, 1 AS k FROM cur) c FULL OUTER JOIN (SELECT *, 1 AS k FROM nxt) n
        ON c.field_name IS NOT DISTINCT FROM n.field_name AND c.operator IS NOT DISTINCT FROM n.operator
       AND c.production_date IS NOT DISTINCT FROM n.production_date)
SELECT t.change_type, coalesce(count(j.change_type), 0) AS keys
FROM (VALUES ('inserted'), ('deleted'), ('changed'), ('unchanged')) t(change_type)
LEFT JOIN j ON j.change_type = t.change_type GROUP BY t.change_type
"""

VALIDATE_RECORDS_SQL = f"""
WITH t AS (SELECT 'crude_oil' AS source_name, * FROM ({TRANSFORM_OIL_SQL})
           UNION ALL SELECT 'natural_gas' AS source_name, * FROM ({TRANSFORM_GAS_SQL})),
k AS (SELECT source_name, count(*) OVER (PARTITION BY source_name, field_name, operator, production_date) AS n FROM t),
c AS (SELECT source_name, count(*) AS rows_extracted, count(*) FILTER (WHERE n = 1) AS rows_valid,
             count(*) FILTER (WHERE n > 1) AS rows_rejected FROM k GROUP BY source_name)
SELECT source_name, rows_extracted, rows_valid, rows_rejected,
       CAST(round_even(CAST(CAST(rows_rejected AS DOUBLE) / rows_extracted AS DECIMAL(38, 30)), 4) AS DOUBLE) AS error_rate,
       CASE WHEN rows_rejected > 0 THEN MAP {{'duplicate_record': rows_rejected}}
            ELSE CAST(MAP {{}} AS MAP(VARCHAR, BIGINT)) END AS errors_by_type
FROM c
"""
