"""Shared pieces of the corpus operators: the word pattern, staging and input columns."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwell.sources import sinks

#: What separates words: the space and the control characters from tab to carriage return.
BLANKS = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text, in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def count_characters(text: Column, characters: str) -> Column:
    """How often any of the given ASCII characters stands in a text."""
    others = "[^" + "".join(f"\\{c}" for c in characters) + "]++"
    return F.octet_length(F.regexp_replace(text, others, ""))


def count_words(text: Column) -> Column:
    return F.size(words(text)).cast("long")


#: The most that a batch of rows holds on its way between Spark and Python, unless one row is longer.
BATCH_BYTES = 4 << 20


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Bounds the batches of all that is written within by ``BATCH_BYTES``, so that the memory of
    Python workers does not follow the length of texts."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


#: Folders written since the innermost ``temporary_tables`` began, if any is open.
_open: list[list[str]] = []


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so later steps do not recompute it."""
    table, folder = sinks.stage(df.sparkSession, df, name)
    if _open:
        _open[-1].append(folder)
    return table


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Removes at its end what ``staged`` has written within. Results must be written by then."""
    _open.append([])
    try:
        yield
    finally:
        for folder in _open.pop():
            sinks.remove_own_folder(spark, folder)
