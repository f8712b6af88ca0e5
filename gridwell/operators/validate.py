"""Record validation with quarantine.

Rules run in a fixed order and accumulate: a record collects the name of every rule it
fails.  Row-level rules are plain column expressions.  The duplicate rule compares raw keys
within a scope (one source): keys are counted with a grouped aggregation (map-side combined),
only keys held by two or more records are kept, and those are joined back null-safely.  A hot
key therefore never forms one huge window partition; adaptive execution can split the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridwell.functions.expressions import is_blank, round_half_even, value_as_date, value_as_number

REQUIRED_COLUMNS = ("field_name", "operator", "production_date", "volume_m3")
RECORD_KEY = ("field_name", "operator", "production_date")
YEAR_MIN, YEAR_MAX = 1900, 2100

MISSING_FIELD_NAME = "missing_field_name"
MISSING_OPERATOR = "missing_operator"
INVALID_VOLUME = "invalid_volume"
NEGATIVE_VOLUME = "negative_volume"
INVALID_PRODUCTION_DATE = "invalid_production_date"
INVALID_PRODUCTION_YEAR = "invalid_production_year"
DUPLICATE_RECORD = "duplicate_record"
MISSING_REQUIRED_COLUMNS = "missing_required_columns"
UNKNOWN_ERROR = "unknown_error"

# Rule order: errors are listed in this order.
RULE_ORDER = (
    MISSING_FIELD_NAME,
    MISSING_OPERATOR,
    INVALID_VOLUME,
    NEGATIVE_VOLUME,
    INVALID_PRODUCTION_DATE,
    INVALID_PRODUCTION_YEAR,
    DUPLICATE_RECORD,
)
ROW_RULES = RULE_ORDER[:-1]


def parsed_volume(df: DataFrame) -> Column:
    return value_as_number("volume_m3", df.schema["volume_m3"].dataType)


def parsed_date(df: DataFrame) -> Column:
    return value_as_date("production_date", df.schema["production_date"].dataType)


def row_rules(df: DataFrame, volume: Column | None = None, date: Column | None = None) -> list[tuple[str, Column]]:
    """The six row-level rules as (name, failing condition), in rule order.

    ``volume`` and ``date`` may name already parsed columns, so that parsing runs once.
    """
    volume = parsed_volume(df) if volume is None else volume
    date = parsed_date(df) if date is None else date
    return [
        (MISSING_FIELD_NAME, is_blank("field_name")),
        (MISSING_OPERATOR, is_blank("operator")),
        (INVALID_VOLUME, volume.isNull()),
        (NEGATIVE_VOLUME, F.coalesce(volume < 0, F.lit(False))),
        (INVALID_PRODUCTION_DATE, date.isNull()),
        (INVALID_PRODUCTION_YEAR, F.coalesce(~F.year(date).between(YEAR_MIN, YEAR_MAX), F.lit(False))),
    ]


def duplicate_group_size(df: DataFrame, scope: Sequence[str] = ("source_name",), key: Sequence[str] = RECORD_KEY) -> DataFrame:
    """Add ``group_size``: the number of records sharing the raw key within the scope when it
    is two or more, else null.  Null key parts equal each other."""
    cols = [*scope, *key]
    shared = (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("group_size"))
        .where(F.col("group_size") > 1)
        .select(*[F.col(c).alias(f"__k_{c}") for c in cols], "group_size")
    )
    cond = None
    for c in cols:
        term = F.col(c).eqNullSafe(F.col(f"__k_{c}"))
        cond = term if cond is None else cond & term
    return df.join(shared, cond, "left").drop(*[f"__k_{c}" for c in cols])


def tag(df: DataFrame, scope: Sequence[str] = ("source_name",)) -> DataFrame:
    """Add ``errors``: every rule the record fails, in rule order (empty when valid).

    Also adds ``parsed_volume`` and ``parsed_date`` (each parsed once per row).
    """
    with_dups = duplicate_group_size(df, scope).withColumns(
        {"parsed_volume": parsed_volume(df), "parsed_date": parsed_date(df)}
    )
    rules = row_rules(with_dups, F.col("parsed_volume"), F.col("parsed_date"))
    flags = [F.when(cond, F.lit(name)) for name, cond in rules]
    flags.append(F.when(F.col("group_size").isNotNull(), F.lit(DUPLICATE_RECORD)))
    return with_dups.withColumn("errors", F.array_compact(F.array(*flags)))


def rule_failures(df: DataFrame, rule: str) -> DataFrame:
    """Rows failing one row-level rule, with the raw value the rule looked at."""
    conditions = dict(row_rules(df))
    column = {
        MISSING_FIELD_NAME: "field_name",
        MISSING_OPERATOR: "operator",
        INVALID_VOLUME: "volume_m3",
        NEGATIVE_VOLUME: "volume_m3",
        INVALID_PRODUCTION_DATE: "production_date",
        INVALID_PRODUCTION_YEAR: "production_date",
    }[rule]
    return df.where(conditions[rule]).select(
        "workbook", "row_id", "source_name", F.col(column).cast("string").alias("value")
    )


_TAG_COLUMNS = ("errors", "group_size", "parsed_volume", "parsed_date")


def valid_rows(tagged: DataFrame) -> DataFrame:
    """Records without errors, with volume and date typed; other columns untouched."""
    keep = [c for c in tagged.columns if c not in _TAG_COLUMNS]
    return (
        tagged.where(F.size("errors") == 0)
        .withColumn("volume_m3", F.col("parsed_volume"))
        .withColumn("production_date", F.col("parsed_date"))
        .select(*keep)
    )


def rejected_rows(tagged: DataFrame) -> DataFrame:
    """Records with errors, unchanged, plus ``validation_errors`` joined by ';' in rule order."""
    keep = [c for c in tagged.columns if c not in _TAG_COLUMNS]
    return tagged.where(F.size("errors") > 0).select(*keep, F.array_join("errors", ";").alias("validation_errors"))


def error_rate(rejected: Column, extracted: Column) -> Column:
    """rejected / extracted rounded to 4 places (half-even on the exact value); 0.0 for none."""
    return F.when(extracted > 0, round_half_even(rejected / extracted, 4)).otherwise(F.lit(0.0))


def summary(tagged: DataFrame, scope: Sequence[str] = ("source_name",)) -> DataFrame:
    """Per scope: rows_extracted, rows_valid, rows_rejected, error_rate."""
    counts = tagged.groupBy(*scope).agg(
        F.count(F.lit(1)).alias("rows_extracted"), F.count_if(F.size("errors") > 0).alias("rows_rejected")
    )
    return counts.select(
        *scope,
        "rows_extracted",
        (F.col("rows_extracted") - F.col("rows_rejected")).alias("rows_valid"),
        "rows_rejected",
        error_rate(F.col("rows_rejected"), F.col("rows_extracted")).alias("error_rate"),
    )


def errors_by_type(tagged: DataFrame, scope: Sequence[str] = ("source_name",)) -> DataFrame:
    """Failures per scope and rule; a record counts once for each rule it fails."""
    return (
        tagged.where(F.size("errors") > 0)
        .select(*scope, F.explode("errors").alias("issue_type"))
        .groupBy(*scope, "issue_type")
        .agg(F.count(F.lit(1)).alias("failures"))
    )


def summary_with_types(tagged: DataFrame, scope: Sequence[str] = ("source_name",)) -> DataFrame:
    """``summary`` plus errors_by_type as a map (rule -> failing rows), from one aggregation."""
    failing = {rule: F.count_if(F.array_contains("errors", rule)) for rule in RULE_ORDER}
    counts = tagged.groupBy(*scope).agg(
        F.count(F.lit(1)).alias("rows_extracted"),
        F.count_if(F.size("errors") > 0).alias("rows_rejected"),
        F.map_from_arrays(F.array(*map(F.lit, failing)), F.array(*failing.values())).alias("failures"),
    )
    return counts.select(
        *scope,
        "rows_extracted",
        (F.col("rows_extracted") - F.col("rows_rejected")).alias("rows_valid"),
        "rows_rejected",
        error_rate(F.col("rows_rejected"), F.col("rows_extracted")).alias("error_rate"),
        F.map_filter("failures", lambda _, n: n > 0).alias("errors_by_type"),
    )


def sole_valid_records(records: DataFrame) -> DataFrame:
    """Typed records (workbook, row_id, source_name and the record columns) that pass every rule.

    Keys are counted while their rows are grouped, so nothing is joined back: a key of one record
    keeps it, and a key of several keeps none.
    """
    rest = F.struct("workbook", "row_id", "volume_m3")
    keyed = records.groupBy("source_name", *RECORD_KEY).agg(F.count(F.lit(1)).alias("__n"), F.min(rest).alias("__row"))
    sole = keyed.where(F.col("__n") == 1).select("source_name", *RECORD_KEY, "__row.*")
    failed = [F.coalesce(condition, F.lit(False)) for _, condition in row_rules(sole)]
    return sole.where(~F.greatest(*failed)).select(*records.columns)


def missing_columns(df: DataFrame) -> list[str]:
    """Required record columns absent from ``df`` (exact, case-sensitive names), in order."""
    return [c for c in REQUIRED_COLUMNS if c not in df.columns]


def reject_whole_feed(df: DataFrame, missing: Sequence[str], scope: Sequence[str] = ("source_name",)) -> tuple[DataFrame, DataFrame]:
    """A feed lacking required columns: every row is rejected and no other rule runs.

    Returns (rejected rows, summary).  The summary counts missing columns, not rows, under
    ``missing_required_columns``.
    """
    rejected = df.withColumn("validation_errors", F.lit(MISSING_REQUIRED_COLUMNS))
    counts = df.groupBy(*scope).agg(F.count(F.lit(1)).alias("rows_extracted"))
    summary_df = counts.select(
        *scope,
        "rows_extracted",
        F.lit(0).cast("long").alias("rows_valid"),
        F.col("rows_extracted").alias("rows_rejected"),
        F.when(F.col("rows_extracted") > 0, F.lit(1.0)).otherwise(F.lit(0.0)).alias("error_rate"),
        F.create_map(F.lit(MISSING_REQUIRED_COLUMNS), F.lit(len(missing)).cast("long")).alias("errors_by_type"),
        F.array(*[F.lit(c) for c in missing]).alias("missing_columns"),
    )
    return rejected, summary_df


def validate(df: DataFrame, scope: Sequence[str] = ("source_name",)) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Validate records: returns (valid rows, rejected rows, summary per scope).

    Accepts raw text or typed dates and volumes.  If a required column is missing, the whole
    feed is rejected instead.
    """
    missing = missing_columns(df)
    if missing:
        rejected, summary_df = reject_whole_feed(df, missing, scope)
        return df.limit(0), rejected, summary_df
    tagged = tag(df, scope)
    summary_df = summary_with_types(tagged, scope).withColumn(
        "missing_columns", F.array().cast("array<string>")
    )
    return valid_rows(tagged), rejected_rows(tagged), summary_df


def issue_rows(rejected: DataFrame, run_id: Column, created_at: Column) -> DataFrame:
    """One issue per rejected record and error type, carrying the record as JSON.

    The JSON holds every column of the rejected row, nulls included.  A row without a
    ``validation_errors`` column yields ``unknown_error``.  issue_id is unique text
    (run id plus a Spark-generated unique number).
    """
    detail = F.to_json(F.struct(*[F.col(c) for c in rejected.columns]), {"ignoreNullFields": "false"})
    if "validation_errors" in rejected.columns:
        types = F.split(F.coalesce(F.col("validation_errors"), F.lit(UNKNOWN_ERROR)), ";")
    else:
        types = F.array(F.lit(UNKNOWN_ERROR))
    exploded = rejected.select(
        run_id.alias("pipeline_run_id"),
        F.col("source_name"),
        F.col("workbook"),
        F.col("row_id").cast("string").alias("row_identifier"),
        F.explode(types).alias("issue_type"),
        detail.alias("issue_detail"),
        created_at.alias("created_at"),
    )
    issue_id = F.concat(F.col("pipeline_run_id"), F.lit("-"), F.monotonically_increasing_id().cast("string"))
    return exploded.select(issue_id.alias("issue_id"), *exploded.columns)
