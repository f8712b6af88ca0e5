"""Full refresh of a production table held in a relational database, over JDBC.

The table is emptied (TRUNCATE, keeping its definition) and the rows are inserted in batches
of ``batch_size`` rows per statement group, from ``num_partitions`` parallel connections.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from gridwell.operators.load import production_rows


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    batch_size: int = 1000,
    num_partitions: int | None = None,
) -> None:
    """Replace the rows of ``table`` at ``url`` with ``df``; any error names the table."""
    writer = (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("truncate", "true")
        .option("batchsize", str(batch_size))
        .mode("overwrite")
    )
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    try:
        writer.save()
    except Exception as exc:
        raise RuntimeError(f"Failed to load data into {table}: {exc}") from exc


def read_jdbc(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def replace_production_jdbc(
    spark: SparkSession,
    rows_with_ids: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    batch_size: int = 1000,
) -> DataFrame:
    """Load conformed rows with ids into a database production table; returns it read back."""
    write_jdbc(production_rows(rows_with_ids), url, table, properties, batch_size)
    return read_jdbc(spark, url, table, properties)
