"""Audited refresh jobs against a warehouse folder created by each test."""

import datetime as dt
import io
import zipfile
import itertools

import pytest
from pyspark.sql import functions as F

from gridwell.plans import pipeline as P
from gridwell.specs import CRUDE_OIL, NATURAL_GAS
from tests.grids import gas_report, make_grid, oil_report
from tests.xlsx_builder import build

START = dt.datetime(2026, 6, 1, 8, 0, 0)


def clock():
    counter = itertools.count()
    return lambda: START + dt.timedelta(seconds=next(counter))


def good_grid(spark):
    return make_grid(
        spark,
        {
            "landing/crude_oil/a.xlsx": ("crude_oil", oil_report()),
            "landing/natural_gas/g.xlsx": ("natural_gas", gas_report()),
        },
    )


def test_run_source_success_and_rerun_is_idempotent(spark, workdir):
    wh = P.Warehouse(workdir)
    grid = good_grid(spark)
    first = P.run_source(spark, grid, CRUDE_OIL, wh, clock=clock()).first()
    assert (first["status"], first["rows_extracted"], first["rows_loaded"], first["rows_rejected"]) == ("success", 2, 2, 0)
    assert first["finished_at"] >= first["started_at"]
    table1 = sorted(map(tuple, wh.production(spark, CRUDE_OIL).collect()))
    assert [r[0] for r in table1] == [1, 2] and {r[5] for r in table1} == {"AB"}
    P.run_source(spark, grid, CRUDE_OIL, wh, clock=clock())
    assert sorted(map(tuple, wh.production(spark, CRUDE_OIL).collect())) == table1
    events = wh.events(spark)
    assert events.count() == 4 and events.where(F.col("seq") == 0).count() == 2


def test_all_rejected_is_success_and_empties_target(spark, workdir):
    wh = P.Warehouse(workdir)
    P.run_source(spark, good_grid(spark), CRUDE_OIL, wh, clock=clock())
    clash = make_grid(
        spark,
        {
            "landing/crude_oil/a.xlsx": ("crude_oil", oil_report(values=(1.0, 2.0))),
            "landing/crude_oil/b.xlsx": ("crude_oil", oil_report(values=(3.0, 4.0))),
        },
    )
    row = P.run_source(spark, clash, CRUDE_OIL, wh, clock=clock()).first()
    assert (row["status"], row["rows_extracted"], row["rows_loaded"], row["rows_rejected"]) == ("success", 4, 0, 4)
    assert float(row["error_rate"]) == 1.0
    assert wh.production(spark, CRUDE_OIL).count() == 0
    issues = wh.issues(spark).where(F.col("pipeline_run_id") == row["run_id"])
    assert issues.count() == 4 and {r["issue_type"] for r in issues.collect()} == {"duplicate_record"}


def test_layout_error_fails_without_touching_target(spark, workdir):
    wh = P.Warehouse(workdir)
    P.run_source(spark, good_grid(spark), CRUDE_OIL, wh, clock=clock())
    before = sorted(map(tuple, wh.production(spark, CRUDE_OIL).collect()))
    bad = make_grid(spark, {"landing/crude_oil/x.xlsx": ("crude_oil", [["a"], ["b"], ["c"], ["d"], ["e"], ["f"]])})
    with pytest.raises(P.RunFailed) as err:
        P.run_source(spark, bad, CRUDE_OIL, wh, clock=clock())
    row = err.value.result.first()
    assert (row["status"], row["rows_extracted"], row["rows_loaded"], row["rows_rejected"]) == ("failed", 6, 0, 0)
    assert row["error_message"]
    assert sorted(map(tuple, wh.production(spark, CRUDE_OIL).collect())) == before


def test_missing_sheet_fails_with_zero_rows(spark, workdir):
    wh = P.Warehouse(workdir)
    grid = make_grid(spark, {"landing/crude_oil/x.xlsx": ("crude_oil", oil_report())}, sheet="Data")
    with pytest.raises(P.RunFailed) as err:
        P.run_source(spark, grid, CRUDE_OIL, wh, clock=clock())
    assert err.value.result.first()["rows_extracted"] == 0


def test_issues_survive_a_failing_load(spark, workdir, monkeypatch):
    wh = P.Warehouse(workdir)
    clash = make_grid(
        spark,
        {
            "landing/crude_oil/a.xlsx": ("crude_oil", oil_report(values=(1.0, 2.0))),
            "landing/crude_oil/b.xlsx": ("crude_oil", oil_report(values=(3.0, 5.0), label="Bitumen")),
        },
    )

    def broken(*args, **kwargs):
        raise RuntimeError("Failed to load data into oil_production: disk full")

    monkeypatch.setattr(P, "write_production", broken)
    with pytest.raises(P.RunFailed) as err:
        P.run_source(spark, clash, CRUDE_OIL, wh, clock=clock())
    row = err.value.result.first()
    assert row["status"] == "failed" and "oil_production" in row["error_message"] and row["rows_loaded"] == 0
    assert wh.issues(spark).count() == 4


def test_run_all_sources_stops_after_failure(spark, workdir):
    wh = P.Warehouse(workdir)
    bad = make_grid(
        spark,
        {
            "landing/crude_oil/x.xlsx": ("crude_oil", [["a"], ["b"]]),
            "landing/natural_gas/g.xlsx": ("natural_gas", gas_report()),
        },
    )
    with pytest.raises(P.RunFailed) as err:
        P.run_all_sources(spark, bad, wh, clock=clock())
    assert [r["source_name"] for r in err.value.result.collect()] == ["crude_oil"]
    assert wh.events(spark).where(F.col("source_name") == "natural_gas").count() == 0
    rows = P.run_all_sources(spark, good_grid(spark), wh, clock=clock()).collect()
    assert [(r["source_name"], r["status"]) for r in rows] == [("crude_oil", "success"), ("natural_gas", "success")]


def test_append_issues_continues_ids_and_skips_empty(spark, workdir):
    wh = P.Warehouse(workdir)
    schema = "workbook string, row_id long, source_name string, field_name string, validation_errors string"
    empty = spark.createDataFrame([], schema)
    assert P.append_issues(spark, wh, empty, "r1", START).count() == 0
    rejected = spark.createDataFrame([("f", 1, "s", None, "missing_field_name;duplicate_record"), ("f", 2, "s", "A", None)], schema)
    first = P.append_issues(spark, wh, rejected, "r1", START).collect()
    assert sorted(r["issue_id"] for r in first) == [1, 2, 3]
    assert sorted(r["issue_type"] for r in first) == ["duplicate_record", "missing_field_name", "unknown_error"]
    second = P.append_issues(spark, wh, rejected, "r2", START + dt.timedelta(hours=1)).collect()
    assert sorted(r["issue_id"] for r in second) == [4, 5, 6]
    assert wh.issues(spark).count() == 6


def test_start_finish_dedupe_and_purge(spark, workdir):
    wh = P.Warehouse(workdir)
    c = clock()
    a = P.start_run(spark, wh, "crude_oil", c).first()["run_id"]
    b = P.start_run(spark, wh, "natural_gas", c, run_id="fixed-id").first()["run_id"]
    assert b == "fixed-id"
    fin = P.finish_run(spark, wh, a, "failed", error_message="x", clock=c).first()
    assert fin["source_name"] == "crude_oil" and fin["seq"] == 1
    P.finish_run(spark, wh, b, "success", rows_extracted=3, rows_loaded=3, clock=c)
    repeated = wh.events(spark)
    repeated.write.mode("append").parquet(wh.path("run_events"))
    assert wh.events(spark).count() == 8
    assert P.dedupe_run_events(spark, wh).count() == 4
    out = {r["table_name"]: (r["rows_kept"], r["rows_removed"]) for r in P.purge_runs(spark, wh).collect()}
    assert out["run_events"] == (2, 2)


def test_refresh_from_workbook_files(spark, workdir):
    def package(rows):
        return build([("Tables", dict(enumerate(rows)))])

    oil, gas = package(oil_report()), package(gas_report())
    files = spark.createDataFrame(
        [
            ("file:/x/landing/crude_oil/2026-01/a.xlsx", START, len(oil), oil),
            ("file:/x/landing/natural_gas/2026-01/g.xlsx", START, len(gas), gas),
            ("file:/x/other/readme.txt", START, 1, b"x"),
        ],
        "path string, modification_time timestamp_ntz, length long, content binary",
    )
    wh = P.Warehouse(workdir)
    rows = P.refresh_from_workbook_files(spark, files, wh, clock()).collect()
    assert [(r["source_name"], r["status"], r["rows_loaded"]) for r in rows] == [("crude_oil", "success", 2), ("natural_gas", "success", 2)]
    bad = files.union(spark.createDataFrame([("file:/x/landing/crude_oil/2026-01/b.csv", START, 1, b"x")], files.schema))
    with pytest.raises(P.RunFailed) as err:
        P.refresh_from_workbook_files(spark, bad, wh, clock())
    row = err.value.result.first()
    assert (row["source_name"], row["status"], row["rows_extracted"]) == ("crude_oil", "failed", 0)


def test_resume_after_failure(spark, workdir):
    wh = P.Warehouse(workdir)
    c = clock()
    bad = make_grid(spark, {"landing/crude_oil/x.xlsx": ("crude_oil", [["a"]])})
    with pytest.raises(P.RunFailed):
        P.run_source(spark, bad, CRUDE_OIL, wh, clock=c)
    decisions = {r["source_name"]: r for r in P.resume_after_failure(spark, good_grid(spark), wh, clock=c).collect()}
    assert decisions["crude_oil"]["rerun"] and decisions["crude_oil"]["last_status"] == "failed"
    assert decisions["natural_gas"]["rerun"] and decisions["natural_gas"]["last_run_id"] is None
    assert wh.production(spark, CRUDE_OIL).count() == 2 and wh.production(spark, NATURAL_GAS).count() == 2
    again = P.resume_after_failure(spark, good_grid(spark), wh, clock=c).collect()
    assert not any(r["rerun"] for r in again)


def test_quarantine_laws(spark, workdir, sf001):
    wh = P.Warehouse(workdir)
    staged = spark.read.parquet(f"{sf001}/staged_records.parquet")
    summary = P.quarantine_staged_records(spark, staged, wh, clock()).collect()
    issues = wh.issues(spark).count()
    assert sum(sum(r["errors_by_type"].values()) for r in summary) == issues
    for r in summary:
        assert r["rows_valid"] + r["rows_rejected"] == r["rows_extracted"]
    assert spark.read.parquet(wh.path("valid_records")).count() + spark.read.parquet(wh.path("rejected_records")).count() == staged.count()
    runs = wh.events(spark).where(F.col("seq") == 1).collect()
    assert len(runs) == len(summary) and {r["status"] for r in runs} == {"success"}


def test_create_tables_is_idempotent(spark, workdir):
    wh = P.Warehouse(workdir)
    assert sorted(P.create_tables(spark, wh)) == ["gas_production", "oil_production", "quality_issues", "run_events"]
    assert P.create_tables(spark, wh) == []
    assert wh.events(spark).count() == 0 and wh.production(spark, CRUDE_OIL).columns[0] == "id"


def test_failure_during_reshaping_reports_grid_rows(spark, workdir, monkeypatch):
    wh = P.Warehouse(workdir)
    grid = good_grid(spark)

    def broken(records):
        raise RuntimeError("cleanup failed")

    monkeypatch.setattr(P.R, "clean_records", broken)
    with pytest.raises(P.RunFailed) as err:
        P.run_source(spark, grid, CRUDE_OIL, wh, clock=clock())
    row = err.value.result.first()
    assert (row["status"], row["rows_extracted"]) == ("failed", 9)


def test_no_workbooks_fails_and_keeps_target(spark, workdir):
    wh = P.Warehouse(workdir)
    P.run_source(spark, good_grid(spark), CRUDE_OIL, wh, clock=clock())
    only_gas = make_grid(spark, {"landing/natural_gas/g.xlsx": ("natural_gas", gas_report())})
    with pytest.raises(P.RunFailed) as err:
        P.run_source(spark, only_gas, CRUDE_OIL, wh, clock=clock())
    assert err.value.result.first()["rows_extracted"] == 0
    assert wh.production(spark, CRUDE_OIL).count() == 2


def test_failed_write_keeps_table_and_logs_failure(spark, workdir, monkeypatch):
    wh = P.Warehouse(workdir)
    P.run_source(spark, good_grid(spark), CRUDE_OIL, wh, clock=clock())
    before = sorted(map(tuple, wh.production(spark, CRUDE_OIL).collect()))
    write = P.sinks.write_version

    def half_written(df, path):
        write(df.limit(1), path)
        raise OSError("disk full")

    monkeypatch.setattr(P.sinks, "write_version", half_written)
    with pytest.raises(P.RunFailed) as err:
        P.run_source(spark, good_grid(spark), CRUDE_OIL, wh, clock=clock())
    assert err.value.result.first()["status"] == "failed"
    assert sorted(map(tuple, wh.production(spark, CRUDE_OIL).collect())) == before
    with pytest.raises(OSError):
        P.purge_runs(spark, wh)
    assert wh.events(spark).where("status = 'failed'").count() == 1


def test_failure_after_the_write_keeps_table_and_logs_failure(spark, workdir, monkeypatch):
    wh = P.Warehouse(workdir)
    P.run_source(spark, good_grid(spark), CRUDE_OIL, wh, clock=clock())
    before = sorted(map(tuple, wh.production(spark, CRUDE_OIL).collect()))
    finish = P.finish_run

    def no_success(spark, warehouse, run_id, status, **kwargs):
        if status == "success":
            raise OSError("log not writable")
        return finish(spark, warehouse, run_id, status, **kwargs)

    monkeypatch.setattr(P, "finish_run", no_success)
    other = make_grid(spark, {"landing/crude_oil/o.xlsx": ("crude_oil", oil_report(values=(7.0, 8.0)))})
    with pytest.raises(P.RunFailed) as err:
        P.run_source(spark, other, CRUDE_OIL, wh, clock=clock())
    assert err.value.result.first()["status"] == "failed"
    assert sorted(map(tuple, wh.production(spark, CRUDE_OIL).collect())) == before


def test_malformed_report_sheet_fails_the_refresh(spark, workdir):
    good = build([("Tables", dict(enumerate(oil_report())))])
    source, broken = zipfile.ZipFile(io.BytesIO(good)), io.BytesIO()
    with zipfile.ZipFile(broken, "w") as target:
        for name in source.namelist():
            data = source.read(name)
            target.writestr(name, data[: len(data) // 2] if "sheets/" in name else data)
    rows = [(f"x/landing/crude_oil/{n}.xlsx", START, len(c), c) for n, c in (("a", good), ("b", broken.getvalue()))]
    files = spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, length long, content binary")
    wh = P.Warehouse(workdir)
    with pytest.raises(P.RunFailed, match="unreadable"):
        P.refresh_from_workbook_files(spark, files, wh, clock())
    assert [r["status"] for r in wh.events(spark).orderBy("seq").collect()] == ["running", "failed"]


def test_resume_tries_every_source(spark, workdir):
    wh = P.Warehouse(workdir)
    books = {"landing/crude_oil/x.xlsx": ("crude_oil", [["a"]]), "landing/natural_gas/g.xlsx": ("natural_gas", gas_report())}
    with pytest.raises(P.RunFailed):
        P.resume_after_failure(spark, make_grid(spark, books), wh, clock=clock())
    assert wh.production(spark, NATURAL_GAS).count() == 2
