"""Small report grids built in tests: cells are None (empty), text, or numbers."""

from __future__ import annotations

from pyspark.sql import types as T

from gridwell.schemas import GRID
from gridwell.sources.xlsx import number_text


def cell(value):
    if value is None:
        return None
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return {"text": number_text(float(value)), "num": float(value)}
    return {"text": str(value), "num": None}


def grid_rows(workbook: str, rows: list[list], sheet: str = "Tables") -> list[tuple]:
    return [(workbook, sheet, i, [cell(v) for v in row]) for i, row in enumerate(rows)]


def make_grid(spark, books: dict[str, tuple[str, list[list]]], sheet: str = "Tables"):
    """books: workbook -> (source_name, rows)."""
    data = []
    for workbook, (source, rows) in books.items():
        data += [r + (source,) for r in grid_rows(workbook, rows, sheet)]
    schema = T.StructType(GRID.fields + [T.StructField("source_name", T.StringType())])
    return spark.createDataFrame(data, schema)


def report(table, unit, label, values, years, stop):
    """A sheet as it is printed: a preface, the table with one category, and a second table."""
    return [
        ["Supply statistics", None, "revised"],
        [],
        [f"{table}: supply by category", None],
        ["Category", *years],
        [None, unit],
        [label, *values],
        [stop, *[12 for _ in values]],
        ["Wells by region", *years],
        ["North", *[7 for _ in values]],
    ]


def oil_report(values=(0.25, 3.5), label="  Bitumen", years=(2016, 2017)):
    return report("Table S4.1", "10^3 m3/d", label, values, years, "Number of wells placed on production")


def gas_report(values=(0.5, 0.125), label="Coalbed methane", years=(2016, 2017)):
    return report("Table S5.1", "10^6 m3/d", label, values, years, "Number of new wells placed on production")
