"""Refreshes from new landing files only, against a full reload of all of them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridwell.plans import incremental
from gridwell.plans.pipeline import RunFailed, Warehouse
from gridwell.specs import CRUDE_OIL, NATURAL_GAS
from tests.grids import gas_report, oil_report
from tests.xlsx_builder import build

SCHEMA = "path string, modification_time timestamp_ntz, content binary"


def landed(spark, *files):
    """Files as (name, day, report rows or raw bytes)."""
    packed = [(f"landing/{p}", dt.datetime(2026, 2, day), r if isinstance(r, bytes) else build([("Tables", dict(enumerate(r)))])) for p, day, r in files]
    return spark.createDataFrame(packed, SCHEMA)


def volumes(spark, warehouse):
    rows = incremental.loaded_records(spark, warehouse).collect()
    return {(r["workbook"].rsplit("/", 1)[1], r["field_name"], r["production_date"].year): float(r["volume_m3"]) for r in rows}


def test_new_file_adds_and_withdraws_records(spark, workdir):
    warehouse = Warehouse(workdir)
    first = ("crude_oil/b.xlsx", 1, oil_report(values=(3.0, 4.0), label="Heavy", years=(2020, 2021)))
    state = incremental.refresh_from_new_files(spark, landed(spark, first, ("crude_oil/bad.xlsx", 1, b"no zip")), warehouse)
    assert {(r["source_name"], r["status"], r["rows_loaded"]) for r in state.collect()} == {("crude_oil", "success", 2), ("natural_gas", "success", 0)}
    assert volumes(spark, warehouse) == {("b.xlsx", "HEAVY", 2020): 3000.0, ("b.xlsx", "HEAVY", 2021): 4000.0}

    # The first file can no longer be read, which shows that it is not decoded again.
    again = ("crude_oil/b.xlsx", 1, b"unreadable now")
    second = ("crude_oil/a.xlsx", 2, oil_report(values=(3.0, 5.0), label="Heavy", years=(2020, 2021)))
    state = incremental.refresh_from_new_files(spark, landed(spark, again, second, ("natural_gas/g.xlsx", 2, gas_report())), warehouse)
    oil = state.where("source_name = 'crude_oil'").first()
    assert (oil["rows_extracted"], oil["rows_loaded"], oil["rows_rejected"]) == (3, 1, 2)
    assert {k: v for k, v in volumes(spark, warehouse).items() if k[0] != "g.xlsx"} == {("a.xlsx", "HEAVY", 2020): 3000.0}
    assert warehouse.production(spark, CRUDE_OIL).count() == 1 and warehouse.production(spark, NATURAL_GAS).count() == 2
    assert warehouse.issues(spark).count() == 2
    assert [(r["path"], r["status"]) for r in incremental.files_set_aside(spark, warehouse).collect()] == [("landing/crude_oil/bad.xlsx", "unreadable")]

    before = warehouse.production(spark, CRUDE_OIL).collect()
    state = incremental.refresh_from_new_files(spark, landed(spark, again, second), warehouse)
    assert state.agg(F.sum("rows_extracted")).first()[0] == 0 and warehouse.production(spark, CRUDE_OIL).collect() == before

    # A changed file replaces what it said before, so the first file's record is valid again.
    changed = ("crude_oil/a.xlsx", 3, oil_report(values=(3.0, 4.0), label="Heavy", years=(2020, 2021)))
    incremental.refresh_from_new_files(spark, landed(spark, again, changed), warehouse)
    assert volumes(spark, warehouse)["a.xlsx", "HEAVY", 2021] == 4000.0


def test_failed_load_is_repeated(spark, workdir, monkeypatch):
    warehouse = Warehouse(workdir)
    files = landed(spark, ("crude_oil/a.xlsx", 1, oil_report()))
    write = incremental.write_production

    def broken(spark, warehouse, spec, rows):
        if spec is NATURAL_GAS:
            raise OSError("disk full")
        return write(spark, warehouse, spec, rows)

    monkeypatch.setattr(incremental, "write_production", broken)
    with pytest.raises(RunFailed, match="disk full"):
        incremental.refresh_from_new_files(spark, files, warehouse)
    assert warehouse.production(spark, CRUDE_OIL).count() == 0 and volumes(spark, warehouse) == {}
    monkeypatch.undo()
    incremental.refresh_from_new_files(spark, files, warehouse)
    assert warehouse.production(spark, CRUDE_OIL).count() == 2 == len(volumes(spark, warehouse))
