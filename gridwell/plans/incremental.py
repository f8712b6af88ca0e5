"""Refresh of the production tables from newly landed workbook files only.

Two append-only tables remember what earlier loads found: ``landed_files``, every file with its
status, and ``record_claims``, the records that each accepted file reports. A load decodes the files
it does not know yet and adds their claims. The production tables then follow from all claims, so a
new file can also withdraw a record, by reporting another volume for it. That gives the rows of a
full reload without decoding any file twice.

A file counts only once its load has written its row in ``landed_files``, which is the load's last
step. Claims of a load that broke off are never read, and the next load takes the same files again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwell.operators import audit as A
from gridwell.operators import reshape as R
from gridwell.operators import validate as V
from gridwell.operators.load import assign_ids, conform_production
from gridwell.plans.pipeline import (
    Clock,
    RunFailed,
    Warehouse,
    append_issues,
    as_clock,
    finish_runs,
    run_state,
    source_of_path,
    start_runs,
    write_production,
)
from gridwell.sources import sinks
from gridwell.sources.tables import spread
from gridwell.sources.workbooks import check_files, decode_files
from gridwell.sources.xlsx import OK
from gridwell.specs import SPECS, ReportSpec

LANDED = "path string, modification_time timestamp_ntz, source_name string, status string, load_id string"
CLAIMS = (
    "workbook string, row_id bigint, source_name string, field_name string, operator string, "
    "production_date date, volume_m3 double, load_id string"
)
#: Status of a workbook whose report sheet holds no rows: nothing to load, nothing wrong.
EMPTY_SHEET = "empty_sheet"
KEY = ["source_name", *V.RECORD_KEY]


def _table(spark: SparkSession, warehouse: Warehouse, name: str, schema: str) -> DataFrame:
    return sinks.read_or_empty(spark, warehouse.path(name), spark.createDataFrame([], schema).schema)


def landed_files(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """The latest version of every file that a load has taken in or set aside, with its status."""
    files = _table(spark, warehouse, "landed_files", LANDED)
    latest = F.max_by(F.struct("source_name", "status", "load_id"), F.struct("modification_time", "load_id"))
    files = files.groupBy("path").agg(F.max("modification_time").alias("modification_time"), latest.alias("latest"))
    return files.select("path", "modification_time", "latest.*")


def files_set_aside(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Files that no load could use, with the input or layout status that says why."""
    return landed_files(spark, warehouse).where(~F.col("status").isin(OK, EMPTY_SHEET)).drop("load_id")


def _read_new_files(files: DataFrame, specs: Sequence[ReportSpec], load_id: str) -> tuple[DataFrame, DataFrame, list[str]]:
    """Status and claims of files not seen before, each file decoded once; staged folders last."""
    spark = files.sparkSession
    sheets = {s.sheet for s in specs}
    statuses, folders = [], []
    for sheet in sorted(sheets):
        mine = files.where(F.col("source_name").isin([s.source_name for s in specs if s.sheet == sheet]))
        statuses.append(check_files(mine, sheet))
    checked = statuses[0]
    for more in statuses[1:]:
        checked = checked.unionByName(more)
    checked, folder = sinks.stage(spark, checked, "file-status")
    folders.append(folder)
    usable = files.join(checked.where(F.col("status") == OK), "path", "left_semi")
    grid, folder = sinks.stage(spark, R.with_source_from_path(decode_files(usable, sheets)), "new-grids")
    folders.append(folder)

    shaped = R.reshape(grid, specs)
    layout = shaped.layout.select(F.col("workbook").alias("path"), F.col("status").alias("layout"))
    status = F.when(F.col("status") != OK, F.col("status")).otherwise(F.coalesce("layout", F.lit(EMPTY_SHEET)))
    landed = files.drop("content").join(checked.hint("merge"), "path").join(layout.hint("merge"), "path", "left")
    landed = landed.select("path", "modification_time", "source_name", status.alias("status"), F.lit(load_id).alias("load_id"))
    landed, folder = sinks.stage(spark, landed, "landed")
    folders.append(folder)
    claims = R.first_of_equal_records(R.complete_records(shaped.records), per_workbook=True)
    return landed, claims.withColumn("load_id", F.lit(load_id)), folders


def _validated(claims: DataFrame, landed: DataFrame) -> DataFrame:
    """Distinct records of the current version of every accepted file, tagged with the rules they fail."""
    current = landed.where(F.col("status") == R.LAYOUT_OK).select(F.col("path").alias("workbook"), "load_id")
    records = claims.join(current, ["workbook", "load_id"], "left_semi")
    return V.tag(R.first_of_equal_records(records))


def loaded_records(spark: SparkSession, warehouse: Warehouse, specs: Sequence[ReportSpec] = SPECS) -> DataFrame:
    """The records in the production tables, with the file and place each one comes from."""
    tagged = _validated(_table(spark, warehouse, "record_claims", CLAIMS), landed_files(spark, warehouse))
    known = tagged.where(F.col("source_name").isin([s.source_name for s in specs]))
    rows = conform_production(V.valid_rows(known), dt.datetime(1970, 1, 1))
    return rows.select("source_name", "workbook", "row_id", "field_name", "operator", "production_date", "volume_m3")


def refresh_from_new_files(
    spark: SparkSession,
    files: DataFrame,
    warehouse: Warehouse,
    clock: Clock | dt.datetime | None = None,
    specs: Sequence[ReportSpec] = SPECS,
) -> DataFrame:
    """Bring the production tables up to date with ``files`` (path, modification_time, content).

    Files of an earlier load are not read again, unless they have changed since. Unusable files are
    set aside and do not stop the others. Each source gets a run in the log: all its distinct
    records count as extracted, and those whose key has several volumes as rejected. Rejected
    records get an issue when a new file reports their key. Without new files the tables stay as
    they are and the runs count no rows. Returns the final state of the runs; raises RunFailed,
    with both tables unchanged, on failure.
    """
    clock, load_id = as_clock(clock), str(uuid.uuid4())
    sources = [s.source_name for s in specs]
    run_ids = start_runs(spark, warehouse, sources, clock)
    folders, published = [], []
    try:
        known = landed_files(spark, warehouse)
        seen = known.select("path", F.col("modification_time").alias("seen at"))
        mine = files.select("path", "modification_time", "content", source_of_path("path").alias("source_name"))
        new = mine.where(F.col("source_name").isin(sources)).join(seen, "path", "left")
        new = new.where(F.col("seen at").isNull() | (F.col("modification_time") > F.col("seen at"))).drop("seen at")
        counts = {}
        if not new.select("path").isEmpty():
            landed, claims, folders = _read_new_files(spread(new), specs, load_id)
            sinks.append(claims, warehouse.path("record_claims"))
            claims = _table(spark, warehouse, "record_claims", CLAIMS)
            replaced = known.join(landed.hint("merge"), "path", "left_anti").unionByName(landed)
            tagged, folder = sinks.stage(spark, _validated(claims, replaced), "validated")
            folders.append(folder)
            counts = {r["source_name"]: r for r in V.summary(tagged).collect()}
            touched = claims.where(F.col("load_id") == load_id).select(*KEY).distinct()
            rejected = V.rejected_rows(tagged).join(touched.hint("merge"), KEY, "left_semi")
            rejected, folder = sinks.stage(spark, rejected, "rejected")
            folders.append(folder)
            append_issues(spark, warehouse, rejected, run_ids, clock)
            valid, at = V.valid_rows(tagged), clock()
            versions = []
            for spec in specs:
                rows = conform_production(valid.where(F.col("source_name") == spec.source_name), at, spec.province)
                versions.append(write_production(spark, warehouse, spec, assign_ids(rows)))
            for version in versions:
                published.append(version)
                sinks.publish(spark, version)
            sinks.append(landed, warehouse.path("landed_files"))
    except Exception as exc:
        for version in published:
            sinks.withdraw(spark, version)
        message = f"{type(exc).__name__}: {exc}"
        failed = [{"run_id": run_ids[s], "source_name": s, "status": A.FAILED, "error_message": message} for s in sources]
        finish_runs(spark, warehouse, failed, clock)
        raise RunFailed(message, run_state(spark, warehouse, list(run_ids.values()))) from exc
    finally:
        for folder in folders:
            sinks.remove_own_folder(spark, folder)
    finished = []
    for source in sources:
        row = counts.get(source)
        loaded = {"rows_extracted": row["rows_extracted"], "rows_loaded": row["rows_valid"], "rows_rejected": row["rows_rejected"], "error_rate": row["error_rate"]} if row else {}
        finished.append({"run_id": run_ids[source], "source_name": source, "status": A.SUCCESS, **loaded})
    finish_runs(spark, warehouse, finished, clock)
    return run_state(spark, warehouse, list(run_ids.values()))
