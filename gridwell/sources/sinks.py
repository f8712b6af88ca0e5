"""File-backed table sinks: append, full replacement and rewrite.

A table starts as one Parquet folder. A replacement writes a new version beside it, in
``<table>.versions``, and publishes it by creating one empty marker file as the last step. Readers
use the newest published version, so a write that fails at any point leaves the table as it was.
Earlier versions are kept; removing them is up to whoever owns the warehouse.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gridwell.session import new_work_dir

PUBLISHED = "_PUBLISHED"


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of all versions of a table, published or not, oldest first."""
    fs, folder = _file_system(spark, f"{path}.versions")
    return sorted(f.getPath().toString() for f in fs.listStatus(folder)) if fs.exists(folder) else []


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _file_system(spark, path)
    return fs.exists(hadoop_path)


def current_folder(spark: SparkSession, path: str) -> str:
    """The folder that holds the table's rows now."""
    published = [v for v in _versions(spark, path) if _exists(spark, f"{v}/{PUBLISHED}")]
    return published[-1] if published else path


def exists(spark: SparkSession, path: str) -> bool:
    return _exists(spark, current_folder(spark, path))


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, or an empty frame of ``schema`` when it does not exist yet."""
    folder = current_folder(spark, path)
    if _exists(spark, folder):
        return spark.read.schema(schema).parquet(folder)
    return spark.createDataFrame([], schema)


def append(df: DataFrame, path: str) -> None:
    """Append rows to a table (new files only; existing files are untouched)."""
    df.write.mode("append").parquet(current_folder(df.sparkSession, path))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this job created itself."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path):
        fs.delete(hadoop_path, True)


def stage(spark: SparkSession, df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write ``df`` to a fresh folder under the shared folder and read it back.

    This evaluates the whole input now (so failures happen here, not during a later
    overwrite) and cuts the lineage, so a lost executor does not recompute the upstream.
    """
    folder = new_work_dir(spark, name)
    path = f"{folder}/data"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path), folder


def write_version(df: DataFrame, path: str) -> str:
    """Write ``df`` as a new, unpublished version of the table and return its folder."""
    spark = df.sparkSession
    number = 1 + max((int(v.rsplit("/", 1)[1].split("-")[0]) for v in _versions(spark, path)), default=0)
    folder = f"{path}.versions/{number:08d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(folder)
    return folder


def publish(spark: SparkSession, version: str) -> None:
    """Make a version the table's current rows."""
    fs, marker = _file_system(spark, f"{version}/{PUBLISHED}")
    fs.create(marker, True).close()


def withdraw(spark: SparkSession, version: str) -> None:
    """Take back a version published in this run, so that the one before it is current again."""
    fs, marker = _file_system(spark, f"{version}/{PUBLISHED}")
    fs.delete(marker, False)


def replace(df: DataFrame, path: str) -> DataFrame:
    """Replace the whole table at ``path`` with ``df``, which may read it, and return the new rows."""
    version = write_version(df, path)
    publish(df.sparkSession, version)
    return df.sparkSession.read.parquet(version)
