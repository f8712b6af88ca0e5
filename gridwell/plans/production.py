"""Reporting queries over the loaded production tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwell.operators import load as L
from gridwell.sources.tables import read_table
from gridwell.specs import CRUDE_OIL, NATURAL_GAS

TOTAL_LABEL = "TOTAL"


def production(spark: SparkSession, base: str) -> DataFrame:
    """Both production tables with their source_name."""
    oil = read_table(spark, base, CRUDE_OIL.target_table).withColumn("source_name", F.lit(CRUDE_OIL.source_name))
    gas = read_table(spark, base, NATURAL_GAS.target_table).withColumn("source_name", F.lit(NATURAL_GAS.source_name))
    return oil.unionByName(gas)


def yearly_totals(table: DataFrame) -> DataFrame:
    """Exact decimal volume per calendar year, in year order with the null year last."""
    return (
        table.groupBy(F.year("production_date").alias("production_year"))
        .agg(F.sum("volume_m3").alias("total_volume_m3"))
        .orderBy(F.asc_nulls_last("production_year"))
    )


def oil_production_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Yearly total crude oil volume (m3/d), TOTAL rows included."""
    return yearly_totals(read_table(spark, base, CRUDE_OIL.target_table))


def gas_production_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Yearly total natural gas volume (m3/d), TOTAL rows included."""
    return yearly_totals(read_table(spark, base, NATURAL_GAS.target_table))


def production_by_field_and_year(spark: SparkSession, base: str) -> DataFrame:
    """Volume and record count per source, category and year across both tables."""
    return production(spark, base).groupBy(
        "source_name", "field_name", F.year("production_date").alias("production_year")
    ).agg(F.sum("volume_m3").alias("total_volume_m3"), F.count(F.lit(1)).alias("records"))


def year_over_year_change(spark: SparkSession, base: str) -> DataFrame:
    """Each category's volume against the previous calendar year (an equi-join on year - 1)."""
    series = production_by_field_and_year(spark, base).where(
        F.col("field_name").isNotNull() & F.col("production_year").isNotNull()
    )
    previous = series.select(
        "source_name",
        "field_name",
        (F.col("production_year") + 1).alias("production_year"),
        F.col("total_volume_m3").alias("previous_volume_m3"),
    )
    joined = series.join(previous, ["source_name", "field_name", "production_year"])
    change = (F.col("total_volume_m3") - F.col("previous_volume_m3")).alias("change_m3")
    pct = F.when(
        F.col("previous_volume_m3") != 0,
        (F.col("total_volume_m3") - F.col("previous_volume_m3")).cast("double") / F.col("previous_volume_m3").cast("double"),
    )
    return joined.select(
        "source_name",
        "field_name",
        "production_year",
        "total_volume_m3",
        "previous_volume_m3",
        change,
        pct.alias("pct_change"),
    )


def field_share_of_total(spark: SparkSession, base: str) -> DataFrame:
    """Each category's share of its source's yearly volume, the reports' TOTAL rows left out."""
    rows = production(spark, base).where(
        F.col("field_name").isNotNull()
        & F.col("production_date").isNotNull()
        & F.col("volume_m3").isNotNull()
        & (F.col("field_name") != TOTAL_LABEL)
    )
    per_field = rows.groupBy("source_name", "field_name", F.year("production_date").alias("production_year")).agg(
        F.sum("volume_m3").alias("volume_m3")
    )
    per_year = per_field.groupBy("source_name", "production_year").agg(F.sum("volume_m3").alias("__year_total"))
    joined = per_field.join(per_year, ["source_name", "production_year"])
    share = F.when(F.col("__year_total") != 0, F.col("volume_m3").cast("double") / F.col("__year_total").cast("double"))
    return joined.select("source_name", "field_name", "production_year", "volume_m3", share.alias("share"))


def check_constraints(spark: SparkSession, base: str) -> DataFrame:
    """Storage-constraint violations of the production and audit tables."""
    parts = [
        L.production_checks(CRUDE_OIL.target_table, read_table(spark, base, CRUDE_OIL.target_table)),
        L.production_checks(NATURAL_GAS.target_table, read_table(spark, base, NATURAL_GAS.target_table)),
        L.run_event_checks(read_table(spark, base, "run_events")),
        L.issue_checks(read_table(spark, base, "quality_issues")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ---------------------------------------------------------------- oracle SQL (DuckDB)
# DuckDB statements of what the queries above return, used by the tests as an oracle, over the stored tables
# registered as views under their own names.

OIL_PRODUCTION_BY_YEAR_SQL = """
SELECT CAST(year(production_date) AS INTEGER) AS production_year, CAST(sum(volume_m3) AS DECIMAL(25, 2)) AS total_volume_m3
FROM oil_production GROUP BY 1 ORDER BY 1 NULLS LAST
"""

GAS_PRODUCTION_BY_YEAR_SQL = OIL_PRODUCTION_BY_YEAR_SQL.replace("oil_production", "gas_production")

_BOTH = """
(SELECT 'crude_oil' AS source_name, * FROM oil_production
 UNION ALL SELECT 'natural_gas' AS source_name, * FROM gas_production)
"""

PRODUCTION_BY_FIELD_AND_YEAR_SQL = f"""
SELECT source_name, field_name, CAST(year(production_date) AS INTEGER) AS production_year,
       CAST(sum(volume_m3) AS DECIMAL(25, 2)) AS total_volume_m3, count(*) AS records
FROM {_BOTH} GROUP BY ALL
"""

YEAR_OVER_YEAR_CHANGE_SQL = f"""
WITH s AS ({PRODUCTION_BY_FIELD_AND_YEAR_SQL})
SELECT a.source_name, a.field_name, a.production_year, a.total_volume_m3, b.total_volume_m3 AS previous_volume_m3,
       a.total_volume_m3 - b.total_volume_m3 AS change_m3,
       CASE WHEN b.total_volume_m3 <> 0
            THEN CAST(a.total_volume_m3 - b.total_volume_m3 AS DOUBLE) / CAST(b.total_volume_m3 AS DOUBLE) END AS pct_change
FROM s a JOIN s b ON a.source_name = b.source_name AND a.field_name = b.field_name
 AND a.production_year = b.production_year + 1
"""

FIELD_SHARE_OF_TOTAL_SQL = f"""
WITH f AS (
  SELECT source_name, field_name, CAST(year(production_date) AS INTEGER) AS production_year,
         CAST(sum(volume_m3) AS DECIMAL(25, 2)) AS volume_m3
  FROM {_BOTH}
  WHERE field_name IS NOT NULL AND production_date IS NOT NULL AND volume_m3 IS NOT NULL AND field_name <> 'TOTAL'
  GROUP BY ALL)
SELECT source_name, field_name, production_year, volume_m3,
       CASE WHEN sum(volume_m3) OVER (PARTITION BY source_name, production_year) <> 0
            THEN CAST(volume_m3 AS DOUBLE) / CAST(sum(volume_m3) OVER (PARTITION BY source_name, production_year) AS DOUBLE) END AS share
FROM f
"""


def _production_checks_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, unnest(['duplicate_id', 'null_id', 'field_name_too_long', 'operator_too_long',
                                        'province_too_long']) AS check_name,
       unnest([(SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {table} WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)),
               count(*) FILTER (WHERE id IS NULL),
               count(*) FILTER (WHERE length(field_name) > 200),
               count(*) FILTER (WHERE length(operator) > 200),
               count(*) FILTER (WHERE length(province) > 10)]) AS violations
FROM {table}
"""


CHECK_CONSTRAINTS_SQL = f"""
SELECT table_name, check_name, CAST(violations AS BIGINT) AS violations FROM (
{_production_checks_sql('oil_production')}
UNION ALL
{_production_checks_sql('gas_production')}
UNION ALL
SELECT 'run_events', unnest(['null_source_name', 'null_status', 'source_name_too_long', 'status_too_long']),
       unnest([count(*) FILTER (WHERE source_name IS NULL), count(*) FILTER (WHERE status IS NULL),
               count(*) FILTER (WHERE length(source_name) > 100), count(*) FILTER (WHERE length(status) > 20)])
FROM run_events
UNION ALL
SELECT 'quality_issues', unnest(['duplicate_id', 'null_source_name', 'null_issue_type', 'source_name_too_long',
                                 'row_identifier_too_long', 'issue_type_too_long']),
       unnest([(SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM quality_issues WHERE issue_id IS NOT NULL GROUP BY issue_id HAVING count(*) > 1)),
               count(*) FILTER (WHERE source_name IS NULL), count(*) FILTER (WHERE issue_type IS NULL),
               count(*) FILTER (WHERE length(source_name) > 100), count(*) FILTER (WHERE length(row_identifier) > 100),
               count(*) FILTER (WHERE length(issue_type) > 100)])
FROM quality_issues)
"""
