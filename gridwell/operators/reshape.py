"""Report reshaping: from positional cell grids to yearly production records.

A report sheet holds a titled table: a title row containing the spec's marker, a year header
on the next row, a unit caption, data rows (label in column 0, one value per year column) and
a stop row.  Every step works on all workbooks at once.  Per-workbook facts (title row, year
columns, section bounds) are small aggregates joined back to the grid; no step gathers a whole
workbook into one task, so one very large workbook does not serialise the job.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridwell.functions.expressions import parse_number, round_half_even, strip, to_double_or_null
from gridwell.operators.sequence import number_by_position
from gridwell.specs import SPECS, ReportSpec

# Characters deleted from labels (they join the words around them): em space, no-break space.
LABEL_DELETED_CHARS = "\u2003\u00a0"

LAYOUT_OK = "ok"
MISSING_SHEET = "missing_sheet"
NO_TITLE = "no_title"
NO_YEAR_COLUMNS = "no_year_columns"
NO_RECORDS = "no_records"

#: Rows meet the facts of their workbook in blocks of 2**BLOCK_BITS positions.
BLOCK_BITS = 14


def spec_value(specs: Sequence[ReportSpec], attr: str, source: Column | None = None) -> Column:
    """Per-row value of a spec attribute, chosen by the row's source_name (null if unknown)."""
    source = F.col("source_name") if source is None else source
    expr = None
    for spec in specs:
        value = F.lit(getattr(spec, attr))
        expr = F.when(source == spec.source_name, value) if expr is None else expr.when(source == spec.source_name, value)
    return expr


def _known(specs: Sequence[ReportSpec]) -> Column:
    return F.col("source_name").isin([s.source_name for s in specs])


def with_source_from_path(df: DataFrame, path_col: str = "workbook") -> DataFrame:
    """Derive source_name from the landing folder: ``.../landing/<source>/...``."""
    return df.withColumn("source_name", F.regexp_extract(F.col(path_col), r"landing/([^/]+)/", 1))


def table_rows(grid: DataFrame, specs: Sequence[ReportSpec] = SPECS) -> DataFrame:
    """Rows of each workbook's report sheet (``Tables``), for the sources the specs cover."""
    return grid.where(_known(specs) & (F.col("sheet") == spec_value(specs, "sheet")))


def _label_text() -> Column:
    return F.get(F.col("cells"), 0).getField("text")


def locate_table(rows: DataFrame, specs: Sequence[ReportSpec] = SPECS) -> DataFrame:
    """First row whose space-joined cell texts contain the title marker.

    Empty cells are written as ``nan`` in the joined line, so a marker split by an empty cell
    does not match, while one split over two adjacent cells does.  Returns one row per
    workbook with a report sheet: workbook, source_name, title_row_idx (null without a title),
    last_row_idx.
    """
    line = F.array_join(F.col("cells.text"), " ", "nan")
    hit = line.contains(spec_value(specs, "title_marker"))
    return rows.groupBy("workbook", "source_name").agg(
        F.min(F.when(hit, F.col("row_idx"))).alias("title_row_idx"), F.max("row_idx").alias("last_row_idx")
    )


def _join_facts(rows: DataFrame, facts: DataFrame) -> DataFrame:
    """Rows from the title's block on, with the facts of their workbook (title_row_idx and last_row_idx
    among them).

    Joined by workbook alone, the rows of a very large workbook would meet in one task. The facts
    are always the side held in memory: a grid whose files look small enough to broadcast is many
    times larger once it is read.
    """
    block = lambda position: F.shiftright(F.col(position).cast("long"), BLOCK_BITS)
    spread = facts.withColumn("__block", F.explode(F.sequence(block("title_row_idx"), block("last_row_idx"))))
    return rows.withColumn("__block", block("row_idx")).join(spread.hint("shuffle_hash"), ["workbook", "__block"]).drop("__block")


def _cell_integer(cell: Column) -> Column:
    """Integer of a header cell: a number truncated toward zero, or text that is a plain integer.

    An integer beyond 64 bits is given as 0, which is no year either.
    """
    num = cell.getField("num")
    text = strip(cell.getField("text"))
    from_num = F.when(F.abs(num) < float("inf"), F.coalesce(num.try_cast("long"), F.lit(0).cast("long")))
    from_text = F.when(num.isNull() & text.rlike(r"^[+-]?[0-9]+$"), F.coalesce(text.try_cast("long"), F.lit(0).cast("long")))
    return F.when(cell.isNull(), F.lit(None).cast("long")).otherwise(F.coalesce(from_num, from_text))


def _scan_years(header: Column, lo: Column, hi: Column) -> Column:
    """Year columns of a header row as an array of (col_idx, year, ordinal) in scan order.

    The scan runs from column 0 rightwards.  Before the first in-range year, cells without an
    integer and out-of-range integers are skipped; after it, a cell without an integer ends the
    scan and out-of-range integers are skipped.  Repeated years are kept.
    """
    ints = F.transform(header, lambda c, i: F.struct(i.alias("col_idx"), _cell_integer(c).alias("n")))

    def in_range(x):
        return x.n.between(lo, hi)

    first = F.array_min(F.transform(F.filter(ints, in_range), lambda x: x.col_idx))
    stop = F.array_min(F.transform(F.filter(ints, lambda x: (x.col_idx > first) & x.n.isNull()), lambda x: x.col_idx))
    kept = F.filter(ints, lambda x: in_range(x) & (x.col_idx >= first) & (stop.isNull() | (x.col_idx < stop)))
    return F.transform(
        kept,
        lambda x, k: F.struct(
            x.col_idx.cast("int").alias("col_idx"), x.n.cast("int").alias("year"), (k + 1).cast("int").alias("ordinal")
        ),
    )


def report_bounds(rows: DataFrame, titles: DataFrame, specs: Sequence[ReportSpec] = SPECS) -> DataFrame:
    """One row per titled workbook with everything positional about its report.

    A single aggregation over the report rows joined to their title gives the header row's
    cells and the first stop row; the year columns are then scanned from the header cells.
    The stop test strips and lower-cases the column-0 text and checks the spec's prefix;
    inner special spaces are left in place for this test.  section_end is null when there is
    no stop row (the section runs to the end of the sheet).
    Returns workbook, source_name, title_row_idx, last_row_idx, section_start, section_end, years.
    """
    titled = titles.where(F.col("title_row_idx").isNotNull()).select("workbook", "title_row_idx", "last_row_idx")
    joined = _join_facts(rows, titled)
    header_at = F.col("title_row_idx") + spec_value(specs, "header_offset")
    start = F.col("title_row_idx") + spec_value(specs, "data_offset")
    label = _label_text()
    is_stop = (
        (F.col("row_idx") >= start)
        & label.isNotNull()
        & F.lower(strip(label)).startswith(spec_value(specs, "stop_prefix"))
    )
    agg = joined.groupBy("workbook", "source_name", "title_row_idx", "last_row_idx").agg(
        F.first(F.when(F.col("row_idx") == header_at, F.col("cells")), ignorenulls=True).alias("__header"),
        F.min(F.when(is_stop, F.col("row_idx"))).alias("section_end"),
    )
    years = F.when(F.col("__header").isNotNull(), _scan_years(F.col("__header"), spec_value(specs, "year_min"), spec_value(specs, "year_max")))
    return agg.select(
        "workbook",
        "source_name",
        F.col("title_row_idx").cast("int"),
        "last_row_idx",
        (F.col("title_row_idx") + spec_value(specs, "data_offset")).cast("int").alias("section_start"),
        F.col("section_end").cast("int"),
        F.coalesce(years, F.array().cast("array<struct<col_idx:int,year:int,ordinal:int>>")).alias("years"),
    )


def year_columns(report: DataFrame) -> DataFrame:
    """Year columns of each report: workbook, source_name, col_idx, year, ordinal (1-based)."""
    return report.select("workbook", "source_name", F.explode("years").alias("__y")).select(
        "workbook", "source_name", "__y.col_idx", "__y.year", "__y.ordinal"
    )


def slice_section(report: DataFrame) -> DataFrame:
    """Data section bounds: from title + 3 up to (excluding) the first stop label."""
    return report.select("workbook", "section_start", "section_end")


def clean_label(label: Column) -> Column:
    """Strip, delete em and no-break spaces (joining the words around them), strip again."""
    return strip(F.translate(strip(label), LABEL_DELETED_CHARS, ""))


def _apply_aliases(cleaned: Column, specs: Sequence[ReportSpec]) -> Column:
    expr = None
    for spec in specs:
        for alias, target in spec.aliases:
            cond = (F.col("source_name") == spec.source_name) & (cleaned == alias)
            expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    return cleaned if expr is None else expr.otherwise(cleaned)


def normalize_labels(rows: DataFrame, report: DataFrame, specs: Sequence[ReportSpec] = SPECS) -> DataFrame:
    """Section rows with a usable label, and the category name derived from it.

    Blank labels are skipped without ending the section.  Aliases apply to the cleaned,
    case-sensitive label before upper-casing.  Keeps the row's cells and the report's year
    columns for unpivoting.  Returns workbook, source_name, row_idx, label, field_name, cells, years.
    """
    bounds = report.select("workbook", "title_row_idx", "last_row_idx", "section_start", "section_end", "years")
    in_section = _join_facts(rows, bounds).where(
        (F.col("row_idx") >= F.col("section_start"))
        & (F.col("section_end").isNull() | (F.col("row_idx") < F.col("section_end")))
    )
    label = _label_text()
    cleaned = clean_label(label)
    return (
        in_section.select(
            "workbook", "source_name", "row_idx", "cells", "years", label.alias("label"), cleaned.alias("__clean")
        )
        .where(F.col("label").isNotNull() & (F.col("__clean") != ""))
        .withColumn("field_name", F.upper(_apply_aliases(F.col("__clean"), specs)))
        .select("workbook", "source_name", "row_idx", "label", "field_name", "cells", "years")
    )


def cell_value(cell: Column) -> Column:
    """Numeric value of a data cell: its number, or strictly numeric text; NaN/inf give null."""
    num = cell.getField("num")
    return F.when(num.isNotNull(), to_double_or_null(num)).otherwise(parse_number(cell.getField("text")))


def _row_values() -> Column:
    """(ordinal, year, value) of a label row for each year column whose cell holds a number."""
    return F.filter(
        F.transform(
            "years",
            lambda y: F.struct(
                y.ordinal.alias("ordinal"),
                y.year.alias("year"),
                cell_value(F.get(F.col("cells"), y.col_idx)).alias("value"),
            ),
        ),
        lambda v: v.value.isNotNull(),
    )


def record_counts(labels: DataFrame) -> DataFrame:
    """Number of records each workbook yields, counted from its label rows without unpivoting."""
    return labels.groupBy("workbook").agg(F.sum(F.size(_row_values())).alias("records"))


def unpivot_years(labels: DataFrame, specs: Sequence[ReportSpec] = SPECS) -> DataFrame:
    """One record per kept row and year column that holds a number, in m3/d.

    Records of a workbook are numbered from 0 in (row_idx, year column) order; the numbering
    works on bounded blocks of rows, so a very large workbook is not ranked in a single task.
    Returns workbook, source_name, row_id, row_idx, field_name, operator, production_date,
    volume_m3.  Negatives and duplicates stay.
    """
    values = labels.select(
        "workbook",
        "source_name",
        "row_idx",
        "field_name",
        F.explode(_row_values()).alias("__v"),
    )
    records = values.select(
        "workbook",
        "source_name",
        "row_idx",
        F.col("__v.ordinal").alias("ordinal"),
        "field_name",
        spec_value(specs, "operator_label").alias("operator"),
        F.make_date(F.col("__v.year"), F.lit(1), F.lit(1)).alias("production_date"),
        round_half_even(F.col("__v.value") * spec_value(specs, "multiplier"), 2).alias("volume_m3"),
    )
    numbered = number_by_position(records, ["workbook"], "row_idx", ["ordinal"], "row_id")
    return numbered.select(
        "workbook",
        "source_name",
        F.col("row_id").cast("long"),
        "row_idx",
        "field_name",
        "operator",
        "production_date",
        "volume_m3",
    )


def layout_status(
    grid: DataFrame,
    titles: DataFrame,
    report: DataFrame,
    counts: DataFrame,
    specs: Sequence[ReportSpec] = SPECS,
) -> DataFrame:
    """Layout status per workbook: the first of missing_sheet, no_title, no_year_columns,
    no_records that applies, else ok.  ``counts`` holds (workbook, records).

    All sides hold a row per workbook and grow together, so they are merged and not broadcast."""
    books = (
        grid.where(_known(specs))
        .groupBy("workbook", "source_name")
        .agg(F.max((F.col("sheet") == spec_value(specs, "sheet")).cast("int")).alias("__has_sheet"))
    )
    n_years = report.select("workbook", F.size("years").alias("__years"))
    n_records = counts.select("workbook", F.col("records").alias("__records"))
    joined = (
        books.join(titles.select("workbook", "title_row_idx").hint("merge"), "workbook", "left")
        .join(n_years.hint("merge"), "workbook", "left")
        .join(n_records.hint("merge"), "workbook", "left")
    )
    status = (
        F.when(F.col("__has_sheet") == 0, F.lit(MISSING_SHEET))
        .when(F.col("title_row_idx").isNull(), F.lit(NO_TITLE))
        .when(F.coalesce(F.col("__years"), F.lit(0)) == 0, F.lit(NO_YEAR_COLUMNS))
        .when(F.coalesce(F.col("__records"), F.lit(0)) == 0, F.lit(NO_RECORDS))
        .otherwise(F.lit(LAYOUT_OK))
    )
    return joined.select("workbook", "source_name", status.alias("status"))


@dataclass
class Reshaped:
    """The lazily built stages of reshaping one set of grids."""

    rows: DataFrame
    titles: DataFrame
    report: DataFrame
    years: DataFrame
    sections: DataFrame
    labels: DataFrame
    records: DataFrame
    layout: DataFrame


def reshape(grid: DataFrame, specs: Sequence[ReportSpec] = SPECS) -> Reshaped:
    """Build every reshaping stage over ``grid`` (workbook, sheet, row_idx, cells, source_name)."""
    rows = table_rows(grid, specs)
    titles = locate_table(rows, specs)
    report = report_bounds(rows, titles, specs)
    labels = normalize_labels(rows, report, specs)
    records = unpivot_years(labels, specs)
    layout = layout_status(grid, titles, report, record_counts(labels), specs)
    return Reshaped(rows, titles, report, year_columns(report), slice_section(report), labels, records, layout)


def complete_records(records: DataFrame) -> DataFrame:
    """Records after dropping incomplete ones, then negative volumes (a value that rounded to
    -0.0 stays, as 0.0)."""
    return (
        records.na.drop(subset=["field_name", "production_date", "volume_m3"])
        .where(F.col("volume_m3") >= 0)
        .withColumn("volume_m3", F.when(F.col("volume_m3") == 0, F.lit(0.0)).otherwise(F.col("volume_m3")))
    )


def first_of_equal_records(records: DataFrame, per_workbook: bool = False) -> DataFrame:
    """Collapse records equal in all four record columns, within each workbook or over all of
    them, keeping the one with the smallest (workbook, row_id).

    A grouped aggregation with map-side combining, so a key repeated across many workbooks costs
    one partial row per task, not one shuffle partition holding them all.
    """
    keys = ["source_name", "field_name", "operator", "production_date", "volume_m3"]
    grouped = records.groupBy(*keys, F.col("workbook").alias("__within")) if per_workbook else records.groupBy(*keys)
    first = grouped.agg(F.min(F.struct("workbook", "row_id")).alias("__first"))
    return first.select(F.col("__first.workbook").alias("workbook"), F.col("__first.row_id").alias("row_id"), *keys)


def clean_records(records: DataFrame) -> DataFrame:
    """Cleanup after unpivoting: complete records, each once."""
    return first_of_equal_records(complete_records(records))


def transform_source(grid: DataFrame, spec: ReportSpec) -> DataFrame:
    """Clean yearly records of one report family, ready for validation.

    Returns workbook, row_id, field_name, operator, production_date, volume_m3 (plus source_name).
    """
    only = grid.where(F.col("source_name") == spec.source_name)
    return clean_records(reshape(only, (spec,)).records)
