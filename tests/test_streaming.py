"""Streaming monitors: results after a stop and restart equal the batch queries."""

import datetime as dt
from decimal import Decimal

from gridwell.operators import audit as A
from gridwell.schemas import RUN_EVENT
from gridwell.streaming import monitors as M

T0 = dt.datetime(2026, 3, 1)


def event(run, seq, minutes, status="running", late_h=0.0):
    at = T0 + dt.timedelta(minutes=minutes)
    return (run, seq, at, "crude_oil", status, 0, 5 if seq else 0, 0, Decimal("0.0000"), None, at + dt.timedelta(hours=late_h))


def test_run_monitor_survives_restart_and_repeats(spark, workdir):
    landing, sink, ckpt = f"{workdir}/in", f"{workdir}/sink", f"{workdir}/ckpt"
    first = [event("a", 0, 0), event("b", 0, 1), event("a", 1, 3, "success")]
    second = [event("a", 1, 3, "success"), event("b", 1, 9, "failed", late_h=30), event("c", 0, 20)]
    spark.createDataFrame(first, RUN_EVENT).coalesce(1).write.mode("append").parquet(landing)

    def run_once():
        stream = spark.readStream.schema(RUN_EVENT).option("maxFilesPerTrigger", 1).parquet(landing)
        query = M.start_run_monitor(stream, sink, ckpt)
        query.awaitTermination()

    run_once()
    assert {r["run_id"]: r["status"] for r in M.run_monitor_view(spark, sink).collect()} == {"a": "success", "b": "running"}
    spark.createDataFrame(second, RUN_EVENT).coalesce(1).write.mode("append").parquet(landing)
    run_once()
    view = sorted(map(tuple, M.run_monitor_view(spark, sink).collect()))
    batch = sorted(map(tuple, A.current_runs(spark.createDataFrame(first + second, RUN_EVENT)).collect()))
    assert view == batch


def test_staged_validation_counts_once(spark, workdir, sf001):
    staged = spark.read.parquet(f"{sf001}/staged_records.parquet")
    landing, sink, ckpt = f"{workdir}/in", f"{workdir}/sink", f"{workdir}/ckpt"
    staged.repartition(3).write.parquet(landing)
    for _ in range(2):
        stream = spark.readStream.schema(staged.schema).option("maxFilesPerTrigger", 1).parquet(landing)
        M.start_staged_validation(stream, sink, ckpt).awaitTermination()
    got = {r["source_name"]: r["rows"] for r in M.staged_validation_view(spark, sink).collect()}
    want = {r["source_name"]: r["count"] for r in staged.groupBy("source_name").count().collect()}
    assert got == want


def test_workbook_ingest_skips_relisted_files(spark, workdir):
    from tests.grids import oil_report
    from tests.xlsx_builder import build

    package = build([("Tables", dict(enumerate(oil_report()[:6])))])
    schema = "path string, modification_time timestamp_ntz, length long, content binary"
    landing, sink, ckpt = f"{workdir}/in", f"{workdir}/sink", f"{workdir}/ckpt"
    first = [("landing/crude_oil/a.xlsx", T0, len(package), package), ("landing/crude_oil/b.csv", T0, 1, b"x")]
    spark.createDataFrame(first, schema).coalesce(1).write.mode("append").parquet(landing)

    def run_once():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
        M.start_workbook_ingest(stream, sink, ckpt).awaitTermination()

    run_once()
    again = first + [("landing/crude_oil/c.xlsx", T0, len(package), package)]
    spark.createDataFrame(again, schema).coalesce(1).write.mode("append").parquet(landing)
    run_once()
    grid = M.ingested_grid_view(spark, sink)
    assert grid.where(grid.workbook.endswith("a.xlsx")).count() == 6
    assert grid.where(grid.workbook.endswith("c.xlsx")).count() == 6
    status = {r["path"]: r["status"] for r in M.ingest_status_view(spark, sink).collect()}
    assert status == {"landing/crude_oil/a.xlsx": "ok", "landing/crude_oil/b.csv": "bad_extension", "landing/crude_oil/c.xlsx": "ok"}


def test_hourly_issue_counts_after_restart(spark, workdir):
    schema = "issue_id long, pipeline_run_id string, source_name string, row_identifier string, issue_type string, issue_detail string, created_at timestamp_ntz"
    rows = [(i, "r", "s", str(i), "t" if i % 2 else "u", "{}", T0 + dt.timedelta(minutes=25 * i)) for i in range(12)]
    landing, sink, ckpt = f"{workdir}/in", f"{workdir}/sink", f"{workdir}/ckpt"
    for part in (rows[6:], rows[:6]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
        M.start_issue_counts_hourly(stream, sink, ckpt).awaitTermination()
    got = {(r["issue_type"], r["window_start"]): r["issues"] for r in M.issue_counts_view(spark, sink).collect()}
    want = {}
    for _, _, _, _, kind, _, at in rows:
        key = (kind, at.replace(minute=0))
        want[key] = want.get(key, 0) + 1
    assert got == want
