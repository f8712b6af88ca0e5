"""Parallel ingest of landing files: input checks and decoding into cell grids.

Each task decodes the files of its input partition with ``gridwell.sources.xlsx`` inside
``mapInArrow`` (Arrow batches in and out, no per-row Python UDF calls).  One file is decoded
by one task; files are spread over tasks by the scan's partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from gridwell.schemas import GRID
from gridwell.sources import xlsx

_FLUSH_ROWS = 4096
_GRID_ARROW = pa.schema(
    [
        pa.field("workbook", pa.string()),
        pa.field("sheet", pa.string()),
        pa.field("row_idx", pa.int32()),
        pa.field("cells", pa.list_(pa.struct([pa.field("text", pa.string()), pa.field("num", pa.float64())]))),
    ]
)
_STATUS_ARROW = pa.schema([pa.field("path", pa.string()), pa.field("status", pa.string())])


def landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """List a landing folder recursively as (path, modification_time, length, content).

    Raises FileNotFoundError when the folder does not exist.
    """
    try:
        listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            raise FileNotFoundError(f"File not found: {folder}") from exc
        raise
    return (
        listed.select(
            "path",
            F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
            "length",
            "content",
        )
    )


def _grid_batches(batches: Iterable[pa.RecordBatch], sheets: frozenset[str] | None) -> Iterator[pa.RecordBatch]:
    columns = {"workbook": [], "sheet": [], "row_idx": [], "cells": []}

    def flush():
        batch = pa.RecordBatch.from_pydict(columns, schema=_GRID_ARROW)
        for values in columns.values():
            values.clear()
        return batch

    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        for i, path in enumerate(paths):
            if path is None or xlsx.extension_status(path) is not None:
                continue
            data = contents[i].as_py()
            try:
                rows = xlsx.decode(data or b"", sheets)
            except (xlsx.UnreadablePackage, RuntimeError, EOFError, OSError, ValueError):
                continue
            for sheet, row_idx, cells in rows:
                columns["workbook"].append(path)
                columns["sheet"].append(sheet)
                columns["row_idx"].append(row_idx)
                columns["cells"].append(
                    [None if c is None else {"text": c[0], "num": c[1]} for c in cells]
                )
                if len(columns["workbook"]) >= _FLUSH_ROWS:
                    yield flush()
    if columns["workbook"]:
        yield flush()


def decode_files(files: DataFrame, sheets: Iterable[str] | None = None) -> DataFrame:
    """Decode every readable .xlsx file into grid rows (workbook, sheet, row_idx, cells).

    ``sheets`` limits decoding to the named sheets.  Unreadable files give no rows; their
    status comes from ``check_files``.
    """
    wanted = None if sheets is None else frozenset(sheets)
    source = files.select("path", "content")
    return source.mapInArrow(lambda it: _grid_batches(it, wanted), GRID)


def _status_batches(batches: Iterable[pa.RecordBatch], required_sheet: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        statuses = []
        for i, path in enumerate(paths):
            if xlsx.extension_status(path or "") is not None:
                statuses.append(xlsx.extension_status(path or ""))
            else:
                statuses.append(xlsx.inspect(path, contents[i].as_py(), required_sheet))
        yield pa.RecordBatch.from_pydict({"path": paths, "status": statuses}, schema=_STATUS_ARROW)


def check_files(files: DataFrame, required_sheet: str = "Tables") -> DataFrame:
    """Input status of every file: bad_extension, unsupported_format, unreadable,
    missing_sheet or ok.  Content is only read for .xlsx paths."""
    source = files.select("path", F.when(F.lower("path").endswith(".xlsx"), F.col("content")).alias("content"))
    return source.mapInArrow(lambda it: _status_batches(it, required_sheet), "path string, status string")
