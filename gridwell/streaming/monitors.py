"""Streaming monitors over the run log, the issue log, submitted records and landing files.

Every job writes through ``foreachBatch`` into folders keyed by micro-batch id.  A batch that
is replayed after a failure overwrites its own folder, and the checkpoint records which
batches committed, so each input row is applied exactly once across stops and restarts.
The current view of each job is a small fold over what the batches wrote.

Stateful folds (runs, hourly counts) use Spark's streaming aggregation in update mode and
keep no watermark: late events must still update their run or hour, so no state is dropped.
Their state grows with the number of runs or (source, type, hour) keys, not with event volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridwell.operators import audit as A
from gridwell.operators import validate as V
from gridwell.sources.workbooks import check_files, decode_files

BATCH = "batch_id"


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/{BATCH}={batch_id}"


def _start(stream: DataFrame, writer, checkpoint: str, output_mode: str = "append", available_now: bool = True) -> StreamingQuery:
    w = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(writer)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def _latest_per_key(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of a change log, keeping each key's row from the latest batch."""
    value_cols = [c for c in changes.columns if c not in keys and c != BATCH]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col(BATCH)).alias("__v"))
    return latest.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in value_cols])


# ---------------------------------------------------------------- run monitor

def start_run_monitor(events: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Fold a stream of run events into per-run state; each batch writes the runs it changed."""
    folded = A.fold_events(events)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(f"{sink}/changes", batch_id))

    return _start(folded, write, checkpoint, "update", available_now)


def run_monitor_view(spark: SparkSession, sink: str) -> DataFrame:
    """Current state of every run seen so far (same rows as ``current_runs`` over the log)."""
    changes = spark.read.parquet(f"{sink}/changes")
    return A.present_runs(_latest_per_key(changes, ["run_id"]))


# ---------------------------------------------------------------- hourly issue counts

def start_issue_counts_hourly(issues: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Count issues per source, type and hour of created_at as they stream in."""
    counts = issues.groupBy("source_name", "issue_type", F.window("created_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("issues")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch.select("source_name", "issue_type", F.col("w.start").alias("window_start"), "issues")
        out.write.mode("overwrite").parquet(_batch_path(f"{sink}/changes", batch_id))

    return _start(counts, write, checkpoint, "update", available_now)


def issue_counts_view(spark: SparkSession, sink: str) -> DataFrame:
    changes = spark.read.parquet(f"{sink}/changes")
    view = _latest_per_key(changes, ["source_name", "issue_type", "window_start"])
    return view.select("source_name", "issue_type", F.col("window_start").cast("timestamp_ntz"), "issues")


# ---------------------------------------------------------------- submitted-record validation

def start_staged_validation(records: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Apply the row-level rules to submitted records as files land.

    Failing rows go to the quarantine folder of their batch; per-batch counts per source go
    to the counts folder.  The duplicate rule needs the whole source and is left to batch
    validation.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rules = V.row_rules(batch)
        flags = [F.when(cond, F.lit(name)) for name, cond in rules]
        tagged = batch.withColumn("errors", F.array_compact(F.array(*flags))).persist()
        try:
            failing = tagged.where(F.size("errors") > 0)
            failing.select(*batch.columns, F.array_join("errors", ";").alias("validation_errors")).write.mode(
                "overwrite"
            ).parquet(_batch_path(f"{sink}/quarantine", batch_id))
            counts = tagged.groupBy("source_name").agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.size("errors") > 0).alias("failing"),
                *[F.count_if(F.array_contains("errors", name)).alias(name) for name, _ in rules],
            )
            counts.write.mode("overwrite").parquet(_batch_path(f"{sink}/counts", batch_id))
        finally:
            tagged.unpersist()

    return _start(records, write, checkpoint, "append", available_now)


def staged_validation_view(spark: SparkSession, sink: str) -> DataFrame:
    counts = spark.read.parquet(f"{sink}/counts")
    return counts.groupBy("source_name").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.sum("failing").cast("long").alias("failing"),
        *[F.sum(name).cast("long").alias(name) for name in V.ROW_RULES],
    )


# ---------------------------------------------------------------- landing-file ingest

def start_workbook_ingest(files: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Check and decode landing files (path, modification_time, length, content) as they
    arrive.  A path already ingested by an earlier batch is skipped, so a file listed again
    after a restart is never decoded twice."""
    spark = files.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        status_root = f"{sink}/status"
        fresh = batch.dropDuplicates(["path"])
        try:
            seen = spark.read.parquet(status_root).where(F.col(BATCH) != batch_id).select("path")
            fresh = fresh.join(seen, "path", "left_anti")
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
        fresh = fresh.persist()
        try:
            check_files(fresh).write.mode("overwrite").parquet(_batch_path(status_root, batch_id))
            decode_files(fresh.where(F.lower("path").endswith(".xlsx"))).write.mode("overwrite").parquet(
                _batch_path(f"{sink}/grid", batch_id)
            )
        finally:
            fresh.unpersist()

    return _start(files, write, checkpoint, "append", available_now)


def ingested_grid_view(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(f"{sink}/grid").drop(BATCH)


def ingest_status_view(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(f"{sink}/status").drop(BATCH)
