"""Workbook decoding and input checks, on packages written by the test itself."""

import datetime as dt

from gridwell.sources import xlsx
from gridwell.sources.workbooks import check_files, decode_files
from tests.xlsx_builder import build

T = dt.datetime(2026, 1, 1)


def sample_package() -> bytes:
    tables = {
        0: ["Table S4.1 Crude oil", None, ("inline", "inline text")],
        2: [None, 2023.0, 2024],
        3: ["  Light ", 1.5, ("formula", 3.25), ("error", "#DIV/0!"), "N/A", ""],
        4: [("rich", ["Ultra", "light"]), ("formula_str", "x"), ("bool", True)],
        6: ["NA", None],
    }
    notes = {1: ["note"]}
    return build([("Contents", {0: ["Contents"]}), ("Tables", tables), ("Notes", notes)])


def test_decode_rows_cells_and_positions():
    rows = {(s, r): c for s, r, c in xlsx.decode(sample_package())}
    assert [k for k in rows if k[0] == "Tables"] == [("Tables", 0), ("Tables", 1), ("Tables", 2), ("Tables", 3), ("Tables", 4)]
    assert rows[("Tables", 1)] == []
    assert rows[("Tables", 0)] == [("Table S4.1 Crude oil", None), None, ("inline text", None)]
    assert rows[("Tables", 2)] == [None, ("2023", 2023.0), ("2024", 2024.0)]
    assert rows[("Tables", 3)] == [("  Light ", None), ("1.5", 1.5), ("3.25", 3.25)]
    assert rows[("Tables", 4)] == [("Ultralight", None), ("x", None), ("TRUE", None)]
    assert rows[("Notes", 0)] == [] and rows[("Notes", 1)] == [("note", None)]
    assert [s for s, _, _ in xlsx.decode(sample_package())][0] == "Contents"


def test_decode_only_requested_sheet():
    assert {s for s, _, _ in xlsx.decode(sample_package(), {"Tables"})} == {"Tables"}


def test_number_text():
    assert [xlsx.number_text(v) for v in (2023.0, 1.5, -4e-07, 0.1 + 0.2)] == ["2023", "1.5", "-4e-07", "0.30000000000000004"]


def test_input_statuses(spark):
    good = sample_package()
    no_tables = build([("Data", {0: ["x"]})])
    empty_tables = build([("Tables", {})])
    files = [
        ("landing/crude_oil/a.xlsx", T, len(good), good),
        ("landing/crude_oil/b.XLSX", T, len(good), good),
        ("landing/crude_oil/c.xls", T, 3, b"abc"),
        ("landing/crude_oil/d.csv", T, 3, b"a,b"),
        ("landing/crude_oil/e.xlsx", T, 0, b""),
        ("landing/crude_oil/f.xlsx", T, 100, good[:100]),
        ("landing/crude_oil/g.xlsx", T, len(no_tables), no_tables),
        ("landing/crude_oil/h.xlsx", T, len(empty_tables), empty_tables),
        ("landing/crude_oil/i.pdf", T, 4, b"%PDF"),
    ]
    df = spark.createDataFrame(files, "path string, modification_time timestamp_ntz, length long, content binary")
    status = {r["path"].rsplit("/", 1)[1]: r["status"] for r in check_files(df).collect()}
    assert status == {
        "a.xlsx": "ok",
        "b.XLSX": "ok",
        "c.xls": "unsupported_format",
        "d.csv": "bad_extension",
        "e.xlsx": "unreadable",
        "f.xlsx": "unreadable",
        "g.xlsx": "missing_sheet",
        "h.xlsx": "ok",
        "i.pdf": "bad_extension",
    }
    grid = decode_files(df).collect()
    books = {r["workbook"].rsplit("/", 1)[1] for r in grid}
    assert books == {"a.xlsx", "b.XLSX", "g.xlsx"}
    assert sum(1 for r in grid if r["workbook"].endswith("a.xlsx") and r["sheet"] == "Tables") == 5


def test_truncated_package_raises_unreadable():
    data = sample_package()
    for cut in (10, len(data) // 2, len(data) - 5):
        assert xlsx.inspect("x.xlsx", data[:cut]) == xlsx.UNREADABLE


def test_landing_folder_listing(spark, workdir):
    import os

    import pytest

    from gridwell.sources.workbooks import landing_files

    with pytest.raises(FileNotFoundError, match="File not found"):
        landing_files(spark, f"{workdir}/missing")
    os.makedirs(f"{workdir}/landing/crude_oil/2026-01")
    with open(f"{workdir}/landing/crude_oil/2026-01/a.xlsx", "wb") as handle:
        handle.write(sample_package())
    files = landing_files(spark, f"{workdir}/landing")
    assert files.columns == ["path", "modification_time", "length", "content"]
    assert {r["status"] for r in check_files(files).collect()} == {"ok"}


def test_landing_file_readiness(spark, workdir):
    from gridwell.plans.files import landing_file_readiness
    from tests.grids import oil_report

    good = build([("Tables", dict(enumerate(oil_report())))])
    untitled = build([("Tables", {0: ["no title here"], 1: [None, 2023]})])
    rows = [
        ("file:/x/landing/crude_oil/a.xlsx", T, len(good), good),
        ("file:/x/landing/crude_oil/b.xlsx", T, len(untitled), untitled),
        ("file:/x/landing/crude_oil/c.csv", T, 1, b"x"),
        ("file:/x/other/d.xlsx", T, len(good), good),
    ]
    spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, length long, content binary").write.parquet(
        f"{workdir}/workbook_files.parquet"
    )
    got = {r["path"].rsplit("/", 1)[1]: (r["input_status"], r["layout_status"], r["ready"]) for r in landing_file_readiness(spark, workdir).collect()}
    assert got == {
        "a.xlsx": ("ok", "ok", True),
        "b.xlsx": ("ok", "no_title", False),
        "c.csv": ("bad_extension", None, False),
    }
