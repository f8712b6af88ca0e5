"""Run and issue audit: an append-only run log folded into current run state.

A run logs a start event (seq 0) and a finish event (seq 1).  The log may hold repeated
deliveries, late events and runs that never finished; every fold below tolerates them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridwell.functions.expressions import epoch_micros
from gridwell.schemas import RUN_EVENT

RUNNING, SUCCESS, FAILED = "running", "success", "failed"

_FINISH_FIELDS = ("status", "rows_extracted", "rows_loaded", "rows_rejected", "error_rate", "error_message")


def micros(c) -> Column:
    """Microseconds since the epoch of a timestamp without zone."""
    col = F.col(c) if isinstance(c, str) else c
    return epoch_micros(col)


def seconds_between(later, earlier) -> Column:
    return (micros(later) - micros(earlier)) / F.lit(1_000_000.0)


def fold_events(events: DataFrame, keys: Sequence[str] = ("run_id",)) -> DataFrame:
    """Partial state per run: source, earliest start, number of finishes, latest finish.

    Associative, so it can run on a stream's micro-batches or a whole log alike.
    """
    finish = F.max_by(
        F.struct("event_at", *_FINISH_FIELDS),
        F.when(F.col("seq") == 1, F.col("event_at")),
    )
    return events.groupBy(*keys).agg(
        F.min("source_name").alias("source_name"),
        F.min(F.when(F.col("seq") == 0, F.col("event_at"))).alias("started_at"),
        F.count_if(F.col("seq") == 1).alias("finishes"),
        finish.alias("finish"),
    )


def present_runs(folded: DataFrame) -> DataFrame:
    """Current run rows from folded state: the finish's outcome, or ``running`` without one."""
    has_finish = F.col("finishes") > 0

    def pick(field: str, default: Column) -> Column:
        return F.when(has_finish, F.col(f"finish.{field}")).otherwise(default)

    return folded.select(
        "run_id",
        "source_name",
        "started_at",
        F.when(has_finish, F.col("finish.event_at")).alias("finished_at"),
        pick("status", F.lit(RUNNING)).alias("status"),
        pick("rows_extracted", F.lit(0).cast("long")).alias("rows_extracted"),
        pick("rows_loaded", F.lit(0).cast("long")).alias("rows_loaded"),
        pick("rows_rejected", F.lit(0).cast("long")).alias("rows_rejected"),
        pick("error_rate", F.lit(0).cast("decimal(8,4)")).alias("error_rate"),
        pick("error_message", F.lit(None).cast("string")).alias("error_message"),
    )


def current_runs(events: DataFrame) -> DataFrame:
    """One current row per run: start time, the latest finish event's outcome, or ``running``.

    A grouped aggregation with map-side combining; exact repeats change nothing.
    """
    return present_runs(fold_events(events))


def dedupe_events(events: DataFrame) -> DataFrame:
    """The run log without exact repeats (rows equal in every column collapse to one)."""
    return events.dropDuplicates()


def event_rows(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    """Build run events from a few audit rows made on the Spark driver (one per start or finish)."""
    ordered = [tuple(r.get(f.name) for f in RUN_EVENT.fields) for r in rows]
    return spark.createDataFrame(ordered, RUN_EVENT)


def start_event(run_id: str, source_name: str, at: dt.datetime) -> dict:
    return {
        "run_id": run_id,
        "seq": 0,
        "event_at": at,
        "source_name": source_name,
        "status": RUNNING,
        "rows_extracted": 0,
        "rows_loaded": 0,
        "rows_rejected": 0,
        "error_rate": _decimal_rate(0.0),
        "error_message": None,
        "recorded_at": at,
    }


def finish_event(
    run_id: str,
    source_name: str,
    status: str,
    at: dt.datetime,
    rows_extracted: int = 0,
    rows_loaded: int = 0,
    rows_rejected: int = 0,
    error_rate: float = 0.0,
    error_message: str | None = None,
) -> dict:
    if status not in (SUCCESS, FAILED):
        raise ValueError(f"a run finishes as {SUCCESS!r} or {FAILED!r}, not {status!r}")
    return {
        "run_id": run_id,
        "seq": 1,
        "event_at": at,
        "source_name": source_name,
        "status": status,
        "rows_extracted": int(rows_extracted),
        "rows_loaded": int(rows_loaded),
        "rows_rejected": int(rows_rejected),
        "error_rate": _decimal_rate(error_rate),
        "error_message": error_message,
        "recorded_at": at,
    }


def _decimal_rate(rate: float):
    from decimal import ROUND_HALF_EVEN, Decimal

    return Decimal(repr(float(rate))).quantize(Decimal("0.0001"), rounding=ROUND_HALF_EVEN)


def orphan_issues(issues: DataFrame, events: DataFrame) -> DataFrame:
    """Issues whose (non-null) run id matches no run in the log."""
    return issues.where(F.col("pipeline_run_id").isNotNull()).join(
        events.select(F.col("run_id").alias("pipeline_run_id")), "pipeline_run_id", "left_anti"
    )


def runs_with_status(events: DataFrame, statuses: Sequence[str]) -> DataFrame:
    return current_runs(events).where(F.col("status").isin(list(statuses))).select("run_id")


def purge(events: DataFrame, issues: DataFrame, statuses: Sequence[str] = (FAILED,)) -> tuple[DataFrame, DataFrame]:
    """Surviving (events, issues) after deleting runs by final status with their issues.

    Issues with a null or unknown run id stay.
    """
    doomed = runs_with_status(events, statuses)
    kept_events = events.join(doomed, "run_id", "left_anti")
    kept_issues = issues.join(doomed.withColumnRenamed("run_id", "pipeline_run_id"), "pipeline_run_id", "left_anti")
    return kept_events, kept_issues


def late_events(events: DataFrame, late_after_hours: float = 1.0) -> DataFrame:
    """Per source and month of event_at: events, late events, and the largest lag in hours."""
    lag_h = seconds_between("recorded_at", "event_at") / F.lit(3600.0)
    distinct = dedupe_events(events)
    return distinct.groupBy(
        "source_name", F.trunc(F.to_date("event_at"), "month").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(lag_h > F.lit(late_after_hours)).alias("late_events"),
        F.max(lag_h).alias("max_lag_h"),
    )


def next_start_after(
    probes: DataFrame,
    runs: DataFrame,
    horizon_s: int,
) -> DataFrame:
    """As-of match: for each probe (probe_id, source_name, at, self_id, self_at), the run of
    the same source with the smallest (started_at, run_id) at or after ``at``, other than
    ``self_id``, if it starts within ``horizon_s`` seconds.

    Runs and probes are bucketed by time (bucket width = horizon).  A probe only needs its own
    bucket and the next, so each run is placed in its bucket and the previous one; every window
    partition then covers one source over two horizons.  Within a partition, ordering by time
    descending turns "nearest following run" into a running ``last`` (linear, no pairs).
    """
    width = F.lit(horizon_s * 1_000_000)
    run_t = micros("started_at")
    run_rows = runs.select(
        "source_name",
        F.explode(F.array(F.floor(run_t / width), F.floor(run_t / width) - 1)).alias("__bucket"),
        run_t.alias("__t"),
        F.lit(1).alias("__kind"),
        F.col("run_id").alias("__rid"),
        F.lit(0).alias("__sub"),
        F.lit(None).cast("string").alias("probe_id"),
        F.lit(None).cast("int").alias("__probe"),
        F.struct(F.col("started_at"), F.col("run_id"), F.col("status")).alias("__cand"),
    )
    at = micros("at")
    first_probe = probes.select(
        "source_name",
        F.floor(at / width).alias("__bucket"),
        at.alias("__t"),
        F.lit(0).alias("__kind"),
        F.lit("").alias("__rid"),
        F.lit(0).alias("__sub"),
        "probe_id",
        F.lit(1).alias("__probe"),
        F.lit(None).cast(run_rows.schema["__cand"].dataType).alias("__cand"),
    )
    # A second probe placed just after the probe's own run, for when that run is the nearest.
    after_self = probes.where(F.col("self_id").isNotNull() & F.col("self_at").isNotNull()).select(
        "source_name",
        F.floor(at / width).alias("__bucket"),
        micros("self_at").alias("__t"),
        F.lit(1).alias("__kind"),
        F.col("self_id").alias("__rid"),
        F.lit(1).alias("__sub"),
        "probe_id",
        F.lit(2).alias("__probe"),
        F.lit(None).cast(run_rows.schema["__cand"].dataType).alias("__cand"),
    )
    stream = run_rows.unionByName(first_probe).unionByName(after_self)
    w = (
        Window.partitionBy("source_name", "__bucket")
        .orderBy(F.desc("__t"), F.desc("__kind"), F.desc("__rid"), F.desc("__sub"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    found = stream.withColumn("__next", F.last("__cand", ignorenulls=True).over(w)).where(F.col("__probe").isNotNull())
    both = found.groupBy("probe_id").agg(
        F.max(F.when(F.col("__probe") == 1, F.col("__next"))).alias("__n1"),
        F.max(F.when(F.col("__probe") == 2, F.col("__next"))).alias("__n2"),
    )
    matched = probes.join(both, "probe_id").select(
        "probe_id",
        "source_name",
        "at",
        F.when(F.col("__n1.run_id") == F.col("self_id"), F.col("__n2")).otherwise(F.col("__n1")).alias("match"),
    )
    within = (micros("match.started_at") >= micros("at")) & (
        micros("match.started_at") <= micros("at") + width
    )
    return matched.where(F.col("match").isNotNull() & within)


def retry_pairs(runs: DataFrame, horizon_s: int = 600) -> DataFrame:
    """Each failed run paired with the first run of its source starting within ``horizon_s``
    seconds after it finished (ties by run id)."""
    failed = runs.where((F.col("status") == FAILED) & F.col("finished_at").isNotNull()).select(
        F.col("run_id").alias("probe_id"),
        "source_name",
        F.col("finished_at").alias("at"),
        F.col("run_id").alias("self_id"),
        F.col("started_at").alias("self_at"),
    )
    candidates = runs.where(F.col("started_at").isNotNull())
    matched = next_start_after(failed, candidates, horizon_s)
    return matched.select(
        F.col("probe_id").alias("failed_run_id"),
        "source_name",
        F.col("match.run_id").alias("retry_run_id"),
        F.col("match.status").alias("retry_status"),
        seconds_between(F.col("match.started_at"), F.col("at")).alias("gap_s"),
    )


def rerun_chains(runs: DataFrame) -> DataFrame:
    """Unbroken series of failed runs of a source, each with the successful run that ended it.

    Failed runs are grouped by the next success, which is looked up within the day first and then
    among the first successes of later days, so no task orders all runs of a source.
    """
    finished = runs.where(F.col("status").isin(SUCCESS, FAILED) & F.col("started_at").isNotNull())
    placed = finished.select("source_name", "status", F.to_date("started_at").alias("day"), F.struct("started_at", "run_id").alias("run"))
    success = F.when(F.col("status") == SUCCESS, F.col("run"))
    later = Window.partitionBy("source_name").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = placed.groupBy("source_name", "day").agg(F.min(success).alias("first"))
    days = days.select("source_name", "day", F.last("first", ignorenulls=True).over(later).alias("later_day"))
    same_day = Window.partitionBy("source_name", "day").orderBy(F.desc("run")).rowsBetween(Window.unboundedPreceding, -1)
    failed = placed.withColumn("next", F.last(success, ignorenulls=True).over(same_day)).where(F.col("status") == FAILED)
    days = days.withColumnsRenamed({"source_name": "__source", "day": "__day"})
    failed = failed.join(days, failed["source_name"].eqNullSafe(days["__source"]) & (failed["day"] == days["__day"]))
    chains = failed.groupBy("source_name", F.coalesce("next", "later_day").alias("resumed"))
    chains = chains.agg(F.min("run").alias("first"), F.count("*").alias("failed_runs"))
    return chains.select(
        "source_name",
        F.col("first.run_id").alias("first_run_id"),
        F.col("first.started_at").alias("first_started_at"),
        "failed_runs",
        F.col("resumed.run_id").alias("resumed_run_id"),
        F.col("resumed.started_at").alias("resumed_at"),
        seconds_between("resumed.started_at", "first.started_at").alias("lost_s"),
    )
