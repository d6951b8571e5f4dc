"""Parse raw lines of the labelled CSV files into typed rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from wardwatch.functions.csv_fields import split_fields, unquote
from wardwatch.functions.reuse import evaluate_once
from wardwatch.functions.times import parse_strict_timestamp
from wardwatch.schemas import TRAINING_LINES

# Maps each CSV header name, in file order, to the column that holds the field's text.
CSV_COLUMNS = {
    "EventType": "event_type",
    "Timestamp": "time_text",
    "Location": "location",
    "Severity": "severity",
    "Details": "details",
    "Is_Anomaly": "label_text",
}
HEADER = ",".join(CSV_COLUMNS)


def split_lines(lines: DataFrame) -> DataFrame:
    """Drop empty lines and headers, and add a string column per field. All are null if ``has_fields`` is false."""
    text = col("line_text")
    fields = evaluate_once(split_fields(text, len(CSV_COLUMNS)))
    split_df = lines.filter(~text.isin("", HEADER)).withColumn("fields", fields)
    checked_df = split_df.selectExpr(
        "*", f"coalesce(array_size(fields), 0) = {len(CSV_COLUMNS)} AS has_fields"
    )
    field_exprs = [
        when(col("has_fields"), unquote(f"get(fields, {index})")).alias(name)
        for index, name in enumerate(CSV_COLUMNS.values())
    ]
    return checked_df.select(*TRAINING_LINES.columns, "has_fields", *field_exprs)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line, adding typed ``event_time`` and ``is_anomaly`` (null if invalid) and a validation ``status``."""
    label = expr("CASE label_text WHEN '0' THEN 0 WHEN '1' THEN 1 END")
    status_sql = """CASE WHEN NOT has_fields THEN 'bad_fields'
                     WHEN event_time IS NULL THEN 'bad_timestamp'
                     WHEN is_anomaly IS NULL THEN 'bad_label'
                     ELSE 'ok' END"""
    parsed_df = split_lines(lines).withColumns(
        {"event_time": parse_strict_timestamp(col("time_text")), "is_anomaly": label}
    )
    return parsed_df.withColumn("status", expr(status_sql)).drop(
        "has_fields", "time_text", "label_text"
    )
