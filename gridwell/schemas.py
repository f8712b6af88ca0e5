"""Fixed schemas of the tables the engine reads and writes."""

from pyspark.sql import types as T

CELL = T.StructType([T.StructField("text", T.StringType()), T.StructField("num", T.DoubleType())])

# One row per sheet row; position lives in row_idx and in the array index.
GRID = T.StructType(
    [
        T.StructField("workbook", T.StringType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("row_idx", T.IntegerType()),
        T.StructField("cells", T.ArrayType(CELL)),
    ]
)

RUN_EVENT = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("event_at", T.TimestampNTZType()),
        T.StructField("source_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_extracted", T.LongType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("rows_rejected", T.LongType()),
        T.StructField("error_rate", T.DecimalType(8, 4)),
        T.StructField("error_message", T.StringType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
    ]
)

ISSUE = T.StructType(
    [
        T.StructField("issue_id", T.LongType()),
        T.StructField("pipeline_run_id", T.StringType()),
        T.StructField("source_name", T.StringType()),
        T.StructField("row_identifier", T.StringType()),
        T.StructField("issue_type", T.StringType()),
        T.StructField("issue_detail", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

PRODUCTION = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("field_name", T.StringType()),
        T.StructField("operator", T.StringType()),
        T.StructField("production_date", T.DateType()),
        T.StructField("volume_m3", T.DecimalType(15, 2)),
        T.StructField("province", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

# Storage limits of the production and audit tables (characters).
PRODUCTION_LIMITS = {"field_name": 200, "operator": 200, "province": 10}
RUN_LIMITS = {"source_name": 100, "status": 20}
ISSUE_LIMITS = {"source_name": 100, "row_identifier": 100, "issue_type": 100}
