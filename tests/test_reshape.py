"""Report reshaping: title, year header, section, labels, unpivot and cleanup."""

import datetime as dt

import pytest

from gridwell.operators import reshape as R
from gridwell.plans import grids
from gridwell.specs import CRUDE_OIL, NATURAL_GAS
from tests.grids import gas_report, make_grid, oil_report


def records(spark, rows, source="crude_oil", workbook="w.xlsx"):
    g = make_grid(spark, {workbook: (source, rows)})
    return R.reshape(g)


def record_tuples(df):
    return sorted(
        (r["field_name"], r["operator"], r["production_date"], r["volume_m3"])
        for r in df.select("field_name", "operator", "production_date", "volume_m3").collect()
    )


def test_oil_volumes_are_thousands(spark):
    g = make_grid(spark, {"oil.xlsx": ("crude_oil", oil_report())})
    out = record_tuples(R.transform_source(g, CRUDE_OIL))
    assert out == [("BITUMEN", "AER Summary", dt.date(2016, 1, 1), 250.0), ("BITUMEN", "AER Summary", dt.date(2017, 1, 1), 3500.0)]


def test_gas_volumes_are_millions(spark):
    g = make_grid(spark, {"gas.xlsx": ("natural_gas", gas_report(values=(0.0, 0.0625, 7.0), years=(1999, 2000, 2001)))})
    out = record_tuples(R.transform_source(g, NATURAL_GAS))
    assert [(r[0], r[2].year, r[3]) for r in out] == [("COALBED METHANE", 1999, 0.0), ("COALBED METHANE", 2000, 62500.0), ("COALBED METHANE", 2001, 7e6)]


@pytest.mark.parametrize(
    "title_cells, found",
    [
        (["Table", "S4.1"], True),
        (["Table S4.10 contents"], True),
        (["Table", None, "S4.1"], False),
        (["table s4.1"], False),
    ],
)
def test_title_match(spark, title_cells, found):
    rows = [[None], title_cells, [None, 2023], ["u"], ["Light", 1.0]]
    titles = records(spark, rows).titles.collect()
    assert (titles[0]["title_row_idx"] == 1) is found


def test_contents_line_before_title_wins(spark):
    rows = [["Contents: Table S4.1 ..."], ["Table S4.1"], [None, 2023], ["u"], ["Light", 1.0]]
    assert records(spark, rows).titles.first()["title_row_idx"] == 0


@pytest.mark.parametrize(
    "header, years",
    [
        (["Year", None, 2023, 2024, None, 2025], [2023, 2024]),
        ([None, 2023, "2024a", 2025], [2023]),
        ([None, 2023, 5, 2024], [2023, 2024]),
        ([None, 2023.9, " 2024 "], [2023, 2024]),
        ([None, "2023.0", 2024], [2024]),
        ([None, 1899, 1900, 2100, 2101], [1900, 2100]),
        ([None, 2023, 2023], [2023, 2023]),
        ([None, "x", 5], []),
    ],
)
def test_year_header_scan(spark, header, years):
    rows = [["Table S4.1"], header, ["u"], ["Light"] + [1.0] * (len(header) - 1)]
    got = [r["year"] for r in records(spark, rows).years.orderBy("ordinal").collect()]
    assert got == years


def test_title_on_last_row_has_no_years(spark):
    r = records(spark, [["x"], ["Table S4.1"]])
    assert r.years.count() == 0
    assert r.layout.first()["status"] == R.NO_YEAR_COLUMNS


def test_unit_row_numbers_are_ignored(spark):
    rows = [["Table S4.1"], [None, 2023], [99.0, 98.0], ["Light", 1.0]]
    assert record_tuples(records(spark, rows).records) == [("LIGHT", "AER Summary", dt.date(2023, 1, 1), 1000.0)]


def test_blank_label_does_not_end_section_and_no_stop_runs_to_end(spark):
    rows = [["Table S4.1"], [None, 2023], ["u"], ["A", 1.0], [None, 7.0], [], ["B", 2.0], ["C", 3.0]]
    names = [r[0] for r in record_tuples(records(spark, rows).records)]
    assert names == ["A", "B", "C"]


def test_oil_stop_label_does_not_stop_gas(spark):
    rows = [["Table S5.1"], [None, 2023], ["u"], ["A", 1.0], ["Number of wells placed on production"], ["B", 2.0]]
    names = [r[0] for r in record_tuples(records(spark, rows, "natural_gas").records)]
    assert "B" in names


def test_stop_label_case_and_padding(spark):
    rows = [["Table S4.1"], [None, 2023], ["u"], ["A", 1.0], ["  NUMBER OF WELLS placed on production (x) "], ["B", 2.0]]
    names = [r[0] for r in record_tuples(records(spark, rows).records)]
    assert names == ["A"]


def test_special_spaces_are_deleted(spark):
    rows = [["Table S4.1"], [None, 2023], ["u"], ["Ultra light", 1.0], [" Heavy", 2.0]]
    names = [r[0] for r in record_tuples(records(spark, rows).records)]
    assert names == ["HEAVY", "ULTRALIGHT"]


def test_alias_is_exact_and_gas_only(spark):
    gas = [["Table S5.1"], [None, 2023], ["u"], ["gasa", 1.0], ["Gasa", 2.0]]
    assert sorted(r[0] for r in record_tuples(records(spark, gas, "natural_gas").records)) == ["GAS", "GASA"]
    oil = [["Table S4.1"], [None, 2023], ["u"], ["Gasa", 1.0]]
    assert [r[0] for r in record_tuples(records(spark, oil).records)] == ["GASA"]


def test_total_rows_are_ordinary_rows(spark):
    rows = [["Table S4.1"], [None, 2023], ["u"], ["Light", 1.0], ["Heavy", 2.0], ["Total", 3.0]]
    total = sum(r[3] for r in record_tuples(records(spark, rows).records))
    assert total == 6000.0


def test_text_values_and_missing_cells(spark):
    rows = [["Table S4.1"], [None, 2021, 2022, 2023, 2024, 2025, 2026], ["u"], ["A", "1.5", "1,000", "1d", "-", None]]
    assert record_tuples(records(spark, rows).records) == [("A", "AER Summary", dt.date(2021, 1, 1), 1500.0)]


def test_tiny_negative_is_kept_as_zero_and_negatives_dropped(spark):
    rows = [["Table S4.1"], [None, 2023, 2024, 2025], ["u"], ["A", -0.000001, -1.0, 2.0]]
    g = make_grid(spark, {"w.xlsx": ("crude_oil", rows)})
    out = R.transform_source(g, CRUDE_OIL).orderBy("row_id").collect()
    assert [(r["row_id"], r["volume_m3"]) for r in out] == [(0, 0.0), (2, 2000.0)]
    assert str(out[0]["volume_m3"]) == "0.0"


def test_all_negative_gives_no_rows_and_all_text_is_no_records(spark):
    neg = [["Table S4.1"], [None, 2023], ["u"], ["A", -1.0]]
    g = make_grid(spark, {"w.xlsx": ("crude_oil", neg)})
    assert R.transform_source(g, CRUDE_OIL).count() == 0
    txt = [["Table S4.1"], [None, 2023], ["u"], ["A", "x"]]
    assert records(spark, txt).layout.first()["status"] == R.NO_RECORDS


def test_row_ids_keep_gaps(spark):
    rows = [["Table S4.1"], [None, 2021, 2022, 2023], ["u"], ["A", 1.0, -1.0, 2.0]]
    g = make_grid(spark, {"w.xlsx": ("crude_oil", rows)})
    assert sorted(r["row_id"] for r in R.transform_source(g, CRUDE_OIL).collect()) == [0, 2]


def test_equal_records_across_workbooks_keep_first(spark):
    report = oil_report()
    g = make_grid(spark, {"b.xlsx": ("crude_oil", report), "a.xlsx": ("crude_oil", report)})
    out = R.transform_source(g, CRUDE_OIL).collect()
    assert {r["workbook"] for r in out} == {"a.xlsx"} and len(out) == 2


def test_layout_statuses(spark):
    books = {
        "ok.xlsx": ("crude_oil", oil_report()),
        "notitle.xlsx": ("crude_oil", [["x"], ["y"], ["z"], ["a"], ["b"], ["c"]]),
        "noyears.xlsx": ("crude_oil", [["Table S4.1"], ["Years"], ["u"], ["A", 1.0]]),
    }
    g = make_grid(spark, books)
    other = make_grid(spark, {"nosheet.xlsx": ("crude_oil", oil_report())}, sheet="Data")
    status = {r["workbook"]: r["status"] for r in R.reshape(g.unionByName(other)).layout.collect()}
    assert status == {
        "ok.xlsx": "ok",
        "notitle.xlsx": "no_title",
        "noyears.xlsx": "no_year_columns",
        "nosheet.xlsx": "missing_sheet",
    }


def test_numbering_is_independent_of_partitioning(spark):
    rows = [["Table S4.1"], [None, 2021, 2022]] + [["u"]] + [[f"L{i}", float(i), float(i) + 0.5] for i in range(300)]
    g = make_grid(spark, {"big.xlsx": ("crude_oil", rows)})
    a = {(r["row_idx"], r["production_date"]): r["row_id"] for r in R.reshape(g).records.collect()}
    b = {(r["row_idx"], r["production_date"]): r["row_id"] for r in R.reshape(g.repartition(7)).records.collect()}
    assert a == b and sorted(a.values()) == list(range(600))


def test_rows_of_one_workbook_in_several_blocks(spark, monkeypatch):
    grid = make_grid(spark, {"landing/crude_oil/a.xlsx": ("crude_oil", oil_report(values=(1.0, 2.0), years=(2020, 2021)))})
    stages = lambda: [sorted(map(str, getattr(R.reshape(grid), k).collect())) for k in ("years", "sections", "records", "layout")]
    whole = stages()
    monkeypatch.setattr(R, "BLOCK_BITS", 1)
    assert stages() == whole and whole[2]


def test_grid_is_not_broadcast_and_sums_come_before_the_join(spark, workdir):
    make_grid(spark, {"landing/crude_oil/a.xlsx": ("crude_oil", oil_report())}).write.parquet(f"{workdir}/sheet_rows.parquet")
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan(R.reshape(spark.read.parquet(f"{workdir}/sheet_rows.parquet")).labels)
    totals = plan(grids.total_row_reconciliation(spark, workdir))
    assert totals.index("LeftSemi") < totals.index("HashAggregate")


def test_layout_facts_are_not_broadcast(spark):
    layout = R.reshape(make_grid(spark, {"landing/crude_oil/a.xlsx": ("crude_oil", oil_report())})).layout
    assert [r["status"] for r in layout.collect()] == ["ok"]
    assert "Broadcast" not in layout._jdf.queryExecution().executedPlan().toString()
