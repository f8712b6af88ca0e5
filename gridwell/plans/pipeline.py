"""Audited refresh jobs: the monthly reload of the production tables with run and issue logs.

A warehouse is a folder holding the stored tables as Parquet folders: ``run_events`` and
``quality_issues`` (append-only logs), ``oil_production`` and ``gas_production`` (replaced on
every successful run), and the quarantine outputs of submitted records.

Each source run follows the same steps: log a start event; check the inputs; reshape and
validate all workbooks of the source together; append one issue per rejected record and error
type; replace the production table with the valid records; log a finish event.  A failure
at any step is logged as a failed finish and re-raised as ``RunFailed``, which carries the
run's final state.  The production table is never touched by a failed run.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwell.functions.expressions import ntz_literal
from gridwell.operators import audit as A
from gridwell.operators import reshape as R
from gridwell.operators import validate as V
from gridwell.operators.load import (
    assign_ids,
    conform_production,
    production_checks,
    production_rows,
)
from gridwell.operators.sequence import number_in_order
from gridwell.schemas import ISSUE, PRODUCTION, RUN_EVENT
from gridwell.session import new_work_dir
from gridwell.sources import sinks
from gridwell.sources.tables import spread
from gridwell.sources.workbooks import check_files, decode_files
from gridwell.sources.xlsx import OK
from gridwell.specs import SPECS, ReportSpec

Clock = Callable[[], dt.datetime]

RUN_RESULT_COLUMNS = (
    "run_id",
    "source_name",
    "status",
    "rows_extracted",
    "rows_loaded",
    "rows_rejected",
    "error_rate",
    "started_at",
    "finished_at",
    "error_message",
)


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def as_clock(clock: Clock | dt.datetime | None) -> Clock:
    """A clock from a callable, a fixed time, or the system UTC time."""
    if clock is None:
        return utc_now
    if isinstance(clock, dt.datetime):
        return lambda: clock
    return clock


class RunFailed(RuntimeError):
    """A run ended as failed; ``result`` holds the rows of the runs started."""

    def __init__(self, message: str, result: DataFrame):
        super().__init__(message)
        self.result = result


@dataclass(frozen=True)
class Warehouse:
    """Folder of stored tables, one Parquet folder per table."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def events(self, spark: SparkSession) -> DataFrame:
        return sinks.read_or_empty(spark, self.path("run_events"), RUN_EVENT)

    def issues(self, spark: SparkSession) -> DataFrame:
        return sinks.read_or_empty(spark, self.path("quality_issues"), ISSUE)

    def production(self, spark: SparkSession, spec: ReportSpec) -> DataFrame:
        return sinks.read_or_empty(spark, self.path(spec.target_table), PRODUCTION)


TABLE_SCHEMAS = {
    "oil_production": PRODUCTION,
    "gas_production": PRODUCTION,
    "run_events": RUN_EVENT,
    "quality_issues": ISSUE,
}


def create_tables(spark: SparkSession, warehouse: Warehouse) -> list[str]:
    """Declare the four typed tables as empty Parquet tables where they do not exist yet.

    Existing tables are left as they are.  Returns the names of the tables created.
    """
    created = []
    for name, schema in TABLE_SCHEMAS.items():
        path = warehouse.path(name)
        if not sinks.exists(spark, path):
            spark.createDataFrame([], schema).write.parquet(path)
            created.append(name)
    return created


# ---------------------------------------------------------------- run log

def _event_frame(spark: SparkSession, event: dict) -> DataFrame:
    return A.event_rows(spark, [event])


def start_run(
    spark: SparkSession,
    warehouse: Warehouse,
    source_name: str,
    clock: Clock | dt.datetime | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Log a run as ``running`` with zero counters; returns the start event as read back."""
    log = warehouse.events(spark)
    if run_id is None:
        run_id = str(uuid.uuid4())
        while log.where(F.col("run_id") == run_id).limit(1).count():
            run_id = str(uuid.uuid4())
    at = as_clock(clock)()
    sinks.append(_event_frame(spark, A.start_event(run_id, source_name, at)), warehouse.path("run_events"))
    return warehouse.events(spark).where((F.col("run_id") == run_id) & (F.col("seq") == 0) & (F.col("event_at") == ntz_literal(at)))


def finish_run(
    spark: SparkSession,
    warehouse: Warehouse,
    run_id: str,
    status: str,
    rows_extracted: int = 0,
    rows_loaded: int = 0,
    rows_rejected: int = 0,
    error_rate: float = 0.0,
    error_message: str | None = None,
    clock: Clock | dt.datetime | None = None,
) -> DataFrame:
    """Log a run's finish with its outcome; returns the finish event as read back."""
    starts = warehouse.events(spark).where((F.col("run_id") == run_id) & (F.col("seq") == 0))
    first = starts.select("source_name", "event_at").orderBy("event_at").first()
    if first is None:
        raise ValueError(f"run {run_id} has no start event")
    at = as_clock(clock)()
    event = A.finish_event(
        run_id, first["source_name"], status, at, rows_extracted, rows_loaded, rows_rejected, error_rate, error_message
    )
    sinks.append(_event_frame(spark, event), warehouse.path("run_events"))
    return warehouse.events(spark).where((F.col("run_id") == run_id) & (F.col("seq") == 1) & (F.col("event_at") == ntz_literal(at)))


def start_runs(
    spark: SparkSession, warehouse: Warehouse, sources: Sequence[str], clock: Clock | dt.datetime | None = None
) -> dict[str, str]:
    """Open one run per source with a single append to the log; returns source -> run id."""
    ids = {source: str(uuid.uuid4()) for source in sources}
    if not ids:
        return ids
    while warehouse.events(spark).where(F.col("run_id").isin(list(ids.values()))).limit(1).count():
        ids = {source: str(uuid.uuid4()) for source in sources}
    at = as_clock(clock)()
    events = A.event_rows(spark, [A.start_event(rid, source, at) for source, rid in ids.items()])
    sinks.append(events, warehouse.path("run_events"))
    return ids


def finish_runs(spark: SparkSession, warehouse: Warehouse, finishes: Sequence[dict], clock: Clock | dt.datetime | None = None) -> None:
    """Close several runs with a single append.  Each dict holds run_id, source_name, status
    and optionally the counters, error_rate and error_message."""
    if not finishes:
        return
    at = as_clock(clock)()
    events = [
        A.finish_event(
            f["run_id"],
            f["source_name"],
            f["status"],
            at,
            f.get("rows_extracted", 0),
            f.get("rows_loaded", 0),
            f.get("rows_rejected", 0),
            f.get("error_rate", 0.0),
            f.get("error_message"),
        )
        for f in finishes
    ]
    sinks.append(A.event_rows(spark, events), warehouse.path("run_events"))


def run_state(spark: SparkSession, warehouse: Warehouse, run_ids: Sequence[str]) -> DataFrame:
    """Current state of the given runs, folded from the log as read back."""
    runs = A.current_runs(warehouse.events(spark).where(F.col("run_id").isin(list(run_ids))))
    return runs.select(*RUN_RESULT_COLUMNS)


# ---------------------------------------------------------------- issue log

def append_issues(
    spark: SparkSession,
    warehouse: Warehouse,
    rejected: DataFrame,
    run_id: str | dict[str, str],
    clock: Clock | dt.datetime | None = None,
) -> DataFrame:
    """Append one issue per rejected record and error type; nothing when there are no rejects.

    New issue ids continue after the largest id in the log, numbered in (workbook, row_id)
    order.  Existing issues are never rewritten.  Returns the added rows as read back.
    """
    at = as_clock(clock)()
    empty = spark.createDataFrame([], ISSUE)
    if rejected.isEmpty():
        return empty
    if isinstance(run_id, dict):
        chosen = None
        for source, rid in run_id.items():
            cond = F.col("source_name") == source
            chosen = F.when(cond, F.lit(rid)) if chosen is None else chosen.when(cond, F.lit(rid))
        run_col = chosen
    else:
        run_col = F.lit(run_id)
    rows = V.issue_rows(rejected, run_col, ntz_literal(at)).drop("issue_id")
    row_num = F.col("row_identifier").try_cast("long")
    keyed = rows.withColumn("__row", F.greatest(F.coalesce(row_num, F.lit(0)), F.lit(0)))
    base = warehouse.issues(spark).agg(F.max("issue_id")).first()[0] or 0
    numbered = number_in_order(keyed, [], "workbook", "__row", ["issue_type"], "__n", start=base + 1)
    added = numbered.select(
        F.col("__n").cast("long").alias("issue_id"),
        "pipeline_run_id",
        "source_name",
        "row_identifier",
        "issue_type",
        "issue_detail",
        "created_at",
    )
    sinks.append(added, warehouse.path("quality_issues"))
    return warehouse.issues(spark).where(F.col("issue_id") > F.lit(base)).where(F.col("created_at") == ntz_literal(at))


# ---------------------------------------------------------------- production tables

def replace_table(
    spark: SparkSession,
    warehouse: Warehouse,
    spec: ReportSpec,
    rows_with_ids: DataFrame,
) -> DataFrame:
    """Replace a production table with new rows (ids assigned) and return it as read back.

    The new rows are written as a version of their own and checked (ids present and unique,
    lengths within limits) before that version is published. A failure leaves the table as it
    was and raises one error naming it.
    """
    version = write_production(spark, warehouse, spec, rows_with_ids)
    sinks.publish(spark, version)
    return spark.read.parquet(version)


def write_production(spark: SparkSession, warehouse: Warehouse, spec: ReportSpec, rows_with_ids: DataFrame) -> str:
    """Write and check a new version of a production table, without publishing it."""
    try:
        version = sinks.write_version(production_rows(rows_with_ids), warehouse.path(spec.target_table))
        checks = production_checks(spec.target_table, spark.read.parquet(version))
        bad = checks.where(F.col("violations") > 0).collect()
    except Exception as exc:
        raise RuntimeError(f"{spec.target_table} keeps its old rows, as the new ones could not be written: {exc}") from exc
    if bad:
        detail = ", ".join(f"{r['check_name']}={r['violations']}" for r in bad)
        raise RuntimeError(f"{spec.target_table} keeps its old rows, as the new ones break constraints: {detail}")
    return version


# ---------------------------------------------------------------- one source

def _fail(
    spark: SparkSession,
    warehouse: Warehouse,
    run_id: str,
    rows_extracted: int,
    message: str,
    clock: Clock,
) -> DataFrame:
    finish_run(spark, warehouse, run_id, A.FAILED, rows_extracted=rows_extracted, error_message=message, clock=clock)
    return run_state(spark, warehouse, [run_id])


def run_source(
    spark: SparkSession,
    grid: DataFrame,
    spec: ReportSpec,
    warehouse: Warehouse,
    run_id: str | None = None,
    clock: Clock | dt.datetime | None = None,
    started: bool = False,
) -> DataFrame:
    """Refresh one source from its report grids with a full audit trail.

    ``grid`` holds workbook, sheet, row_idx, cells and source_name rows (other sources are
    ignored).  Returns the run's final state; raises RunFailed (after logging) on failure, which
    leaves the production table as it was.  With ``started``, ``run_id`` is a run already open.
    """
    clock = as_clock(clock)
    if not started:
        run_id = start_run(spark, warehouse, spec.source_name, clock, run_id).first()["run_id"]
    published = None
    source_grid = grid.where(F.col("source_name") == spec.source_name)
    work = new_work_dir(spark, f"run-{spec.source_name}")
    rows_extracted = None
    shaped = R.reshape(source_grid, (spec,))
    try:
        # Unpivot once; the layout check and the load both read this staged copy.
        shaped.records.write.mode("overwrite").parquet(f"{work}/unpivoted")
        unpivoted = spark.read.parquet(f"{work}/unpivoted")
        counts = unpivoted.groupBy("workbook").agg(F.count(F.lit(1)).alias("records"))
        layout_df = R.layout_status(source_grid, shaped.titles, shaped.report, counts, (spec,))
        layout = {r["status"]: r["n"] for r in layout_df.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
        if not layout:
            message = f"no workbooks of {spec.source_name} to load"
            raise RunFailed(message, _fail(spark, warehouse, run_id, 0, message, clock))
        if layout.get(R.MISSING_SHEET):
            message = f"{layout[R.MISSING_SHEET]} workbook(s) of {spec.source_name} lack the {spec.sheet} sheet"
            result = _fail(spark, warehouse, run_id, 0, message, clock)
            raise RunFailed(message, result)
        bad = {k: v for k, v in layout.items() if k != R.LAYOUT_OK}
        if bad:
            rows_extracted = shaped.rows.count()
            message = "layout errors: " + ", ".join(f"{k}={v}" for k, v in sorted(bad.items()))
            result = _fail(spark, warehouse, run_id, rows_extracted, message, clock)
            raise RunFailed(message, result)
        records = R.clean_records(unpivoted)
        records.write.mode("overwrite").parquet(f"{work}/records")
        records = spark.read.parquet(f"{work}/records")
        tagged = V.tag(records)
        tagged.write.mode("overwrite").parquet(f"{work}/tagged")
        tagged = spark.read.parquet(f"{work}/tagged")
        summary = V.summary(tagged).first()
        extracted = summary["rows_extracted"] if summary else 0
        rejected_n = summary["rows_rejected"] if summary else 0
        rows_extracted = extracted
        rate = summary["error_rate"] if summary else 0.0
        append_issues(spark, warehouse, V.rejected_rows(tagged), run_id, clock)
        valid = V.valid_rows(tagged)
        version = write_production(spark, warehouse, spec, assign_ids(conform_production(valid, clock(), spec.province)))
        loaded_n = spark.read.parquet(version).count()
        published = version
        sinks.publish(spark, version)
        finish_run(
            spark,
            warehouse,
            run_id,
            A.SUCCESS,
            rows_extracted=extracted,
            rows_loaded=loaded_n,
            rows_rejected=rejected_n,
            error_rate=rate,
            clock=clock,
        )
        return run_state(spark, warehouse, [run_id])
    except RunFailed:
        raise
    except Exception as exc:
        if published is not None:
            sinks.withdraw(spark, published)
        if rows_extracted is None:
            # Failed before validation returned: report the report-sheet rows read.
            try:
                rows_extracted = shaped.rows.count()
            except Exception:
                rows_extracted = 0
        message = f"{type(exc).__name__}: {exc}"
        result = _fail(spark, warehouse, run_id, rows_extracted, message, clock)
        raise RunFailed(message, result) from exc
    finally:
        sinks.remove_own_folder(spark, work)


def run_all_sources(
    spark: SparkSession,
    grid: DataFrame,
    warehouse: Warehouse,
    clock: Clock | dt.datetime | None = None,
    specs: Sequence[ReportSpec] = SPECS,
) -> DataFrame:
    """Refresh every source in order, stopping at the first failed one.

    Returns the rows of the runs started; raises RunFailed (carrying them) after a failure.
    """
    results: list[DataFrame] = []
    for spec in specs:
        try:
            results.append(run_source(spark, grid, spec, warehouse, clock=clock))
        except RunFailed as failure:
            results.append(failure.result)
            raise RunFailed(str(failure), _union(results)) from failure
    return _union(results)


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def source_of_path(path_col: str = "path"):
    return F.regexp_extract(F.col(path_col), r"landing/([^/]+)/", 1)


def refresh_from_workbook_files(
    spark: SparkSession,
    files: DataFrame,
    warehouse: Warehouse,
    clock: Clock | dt.datetime | None = None,
    specs: Sequence[ReportSpec] = SPECS,
) -> DataFrame:
    """End-to-end refresh from raw landing files (path, content, ...).

    Per source: every file is checked first; any file not ``ok`` fails the run with no rows
    extracted.  Otherwise only the report sheet of each file is decoded and the source runs
    as ``run_source``.  Sources run in order and stop at the first failure.
    """
    clock = as_clock(clock)
    tagged_files = files.withColumn("__source", source_of_path("path"))
    results: list[DataFrame] = []
    for spec in specs:
        mine = tagged_files.where(F.col("__source") == spec.source_name).drop("__source")
        run_id = start_run(spark, warehouse, spec.source_name, clock).first()["run_id"]
        try:
            status = check_files(mine, spec.sheet)
            bad = status.where(F.col("status") != OK)
            n_bad = bad.count()
            if n_bad:
                examples = ", ".join(f"{r['path']} ({r['status']})" for r in bad.orderBy("path").limit(5).collect())
                message = f"{n_bad} landing file(s) not readable as reports, the first five being: {examples}"
                raise RunFailed(message, _fail(spark, warehouse, run_id, 0, message, clock))
            grid = R.with_source_from_path(decode_files(mine, [spec.sheet]))
            staged, folder = sinks.stage(spark, grid, f"grid-{spec.source_name}")
            try:
                results.append(run_source(spark, staged, spec, warehouse, run_id, clock, started=True))
            finally:
                sinks.remove_own_folder(spark, folder)
        except RunFailed as failure:
            results.append(failure.result)
            raise RunFailed(str(failure), _union(results)) from failure
        except Exception as exc:
            message = f"{type(exc).__name__}: {exc}"
            results.append(_fail(spark, warehouse, run_id, 0, message, clock))
            raise RunFailed(message, _union(results)) from exc
    return _union(results)


def resume_after_failure(
    spark: SparkSession,
    grid: DataFrame,
    warehouse: Warehouse,
    sources: Sequence[str] = tuple(s.source_name for s in SPECS),
    clock: Clock | dt.datetime | None = None,
) -> DataFrame:
    """Rerun sources whose latest run failed or never finished (or that never ran).

    Returns the decision per listed source, taken from the log before any rerun.  Reruns go
    in run order under new run ids. Every one of them is tried; failures are raised at the end.
    """
    runs = A.current_runs(warehouse.events(spark)).where(F.col("source_name").isin(list(sources)))
    latest = runs.groupBy("source_name").agg(
        F.max_by(F.struct("run_id", "status", "started_at"), F.struct("started_at", "run_id")).alias("__last")
    )
    found = {r["source_name"]: r["__last"] for r in latest.collect()}
    decisions = []
    for source in sources:
        last = found.get(source)
        if last is None:
            decisions.append((source, None, None, None, True))
        else:
            decisions.append((source, last["run_id"], last["status"], last["started_at"], last["status"] != A.SUCCESS))
    result = spark.createDataFrame(
        decisions,
        "source_name string, last_run_id string, last_status string, last_started_at timestamp_ntz, rerun boolean",
    )
    rerun = {d[0] for d in decisions if d[4]}
    todo = [spec for spec in SPECS if spec.source_name in rerun]
    failures = []
    for spec in todo:
        try:
            run_source(spark, grid, spec, warehouse, clock=clock)
        except RunFailed as failure:
            failures.append(failure)
    if failures:
        raise RunFailed("; ".join(map(str, failures)), result) from failures[0]
    return result


# ---------------------------------------------------------------- submitted records

def quarantine_staged_records(
    spark: SparkSession,
    staged: DataFrame,
    warehouse: Warehouse,
    clock: Clock | dt.datetime | None = None,
) -> DataFrame:
    """Validate submitted records per source: keep valid rows, quarantine rejects, log issues
    and one audited run per source.  Returns the validation summary per source."""
    clock = as_clock(clock)
    work = new_work_dir(spark, "quarantine")
    try:
        tagged = V.tag(spread(staged))
        tagged.write.mode("overwrite").parquet(f"{work}/tagged")
        tagged = spark.read.parquet(f"{work}/tagged")
        summary = V.summary_with_types(tagged)
        rows = summary.collect()
        run_ids = start_runs(spark, warehouse, [row["source_name"] for row in rows], clock)
        run_col = None
        for source, rid in run_ids.items():
            cond = F.col("source_name") == source
            run_col = F.when(cond, F.lit(rid)) if run_col is None else run_col.when(cond, F.lit(rid))
        if run_col is not None:
            V.valid_rows(tagged).withColumn("run_id", run_col).write.mode("append").partitionBy("run_id").parquet(
                warehouse.path("valid_records")
            )
            rejected = V.rejected_rows(tagged)
            rejected.withColumn("run_id", run_col).write.mode("append").partitionBy("run_id").parquet(
                warehouse.path("rejected_records")
            )
            append_issues(spark, warehouse, rejected, run_ids, clock)
        finish_runs(
            spark,
            warehouse,
            [
                {
                    "run_id": run_ids[row["source_name"]],
                    "source_name": row["source_name"],
                    "status": A.SUCCESS,
                    "rows_extracted": row["rows_extracted"],
                    "rows_loaded": row["rows_valid"],
                    "rows_rejected": row["rows_rejected"],
                    "error_rate": row["error_rate"],
                }
                for row in rows
            ],
            clock,
        )
        return spark.createDataFrame(
            [
                (r["source_name"], r["rows_extracted"], r["rows_valid"], r["rows_rejected"], r["error_rate"], r["errors_by_type"])
                for r in rows
            ],
            "source_name string, rows_extracted bigint, rows_valid bigint, rows_rejected bigint, "
            "error_rate double, errors_by_type map<string,bigint>",
        )
    finally:
        sinks.remove_own_folder(spark, work)


# ---------------------------------------------------------------- log maintenance

def dedupe_run_events(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Rewrite the run log without exact repeats; returns the new log."""
    return sinks.replace(A.dedupe_events(warehouse.events(spark)), warehouse.path("run_events"))


def purge_runs(spark: SparkSession, warehouse: Warehouse, statuses: Sequence[str] = (A.FAILED,)) -> DataFrame:
    """Delete runs by final status with their issues; report rows kept and removed per table."""
    events, issues = warehouse.events(spark), warehouse.issues(spark)
    before_events, before_issues = events.count(), issues.count()
    # Fix the set of purged runs before either log is rewritten.
    doomed, folder = sinks.stage(spark, A.runs_with_status(events, statuses), "purge-runs")
    try:
        kept_events = events.join(doomed, "run_id", "left_anti")
        kept_issues = issues.join(doomed.withColumnRenamed("run_id", "pipeline_run_id"), "pipeline_run_id", "left_anti")
        kept_issues = sinks.replace(kept_issues, warehouse.path("quality_issues"))
        kept_events = sinks.replace(kept_events, warehouse.path("run_events"))
        n_events, n_issues = kept_events.count(), kept_issues.count()
    finally:
        sinks.remove_own_folder(spark, folder)
    return spark.createDataFrame(
        [("run_events", n_events, before_events - n_events), ("quality_issues", n_issues, before_issues - n_issues)],
        "table_name string, rows_kept bigint, rows_removed bigint",
    )


__all__ = [
    "RunFailed",
    "Warehouse",
    "append_issues",
    "create_tables",
    "dedupe_run_events",
    "finish_run",
    "finish_runs",
    "purge_runs",
    "quarantine_staged_records",
    "refresh_from_workbook_files",
    "replace_table",
    "resume_after_failure",
    "run_all_sources",
    "run_source",
    "start_run",
    "start_runs",
]
