"""Saved raw price files: CSV text with the header ``date,original_label,navpu_value``, one fund per file."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalframe.functions.text import finite_number, iso_date
from signalframe.operators.relational import latest_per_key, with_columns

# Read fields as strings so that errors can be classified. Lines without exactly three fields go to `misshapen`.
_LINE_SCHEMA = (
    "date STRING, original_label STRING, navpu_value STRING, misshapen STRING"
)
_CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "misshapen"}

# Spark's CSV parser throws on lines with very many fields, so only lines with exactly three are passed to it.
_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"?+)?+[^,]*+'
_THREE_FIELDS_PATTERN = rf"\A{_FIELD_PATTERN},{_FIELD_PATTERN},{_FIELD_PATTERN}\z"


def read_price_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read ``<input_dir>/fund_id=<id>/*.csv`` into a DataFrame with the ``price_files`` schema."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.csv")
        .load(input_dir)
    )
    return files.selectExpr(
        "xxhash64(path) AS file_id",
        "bigint(fund_id) AS fund_id",
        "CAST(modificationTime AS TIMESTAMP_NTZ) AS saved_at",
        "string(content) AS csv_text",
    )


def get_latest_files(files: DataFrame) -> DataFrame:
    """Return the latest file for each fund, which supersedes all earlier ones."""
    return latest_per_key(files, ["fund_id"], ["saved_at", "file_id"])


def parse_lines(files: DataFrame) -> DataFrame:
    """Parse each non-empty line after the header into a typed row.

    ``status`` is the first matching error (``bad_shape``, ``bad_date``, ``bad_price``) or ``ok``; only ``ok`` rows
    have parsed values. Lines are parsed independently, so an unclosed quote can't corrupt subsequent lines.
    """
    lines = files.selectExpr(
        "file_id",
        "fund_id",
        r"posexplode(split(replace(csv_text, '\r\n', '\n'), '\n')) AS (line_index, line)",
    ).filter("line_index > 0 AND line <> ''")
    fields = F.when(
        F.col("line").rlike(_THREE_FIELDS_PATTERN),
        F.from_csv("line", _LINE_SCHEMA, _CSV_OPTIONS),
    )
    parsed_lines = with_columns(
        lines.withColumn("fields", fields),
        {"day": iso_date("fields.date"), "price": finite_number("fields.navpu_value")},
    )
    status_expr = """CASE WHEN fields IS NULL OR fields.misshapen IS NOT NULL THEN 'bad_shape'
                     WHEN day IS NULL THEN 'bad_date'
                     WHEN price IS NULL AND fields.navpu_value <> 'N/A' THEN 'bad_price'
                     ELSE 'ok' END"""
    return with_columns(parsed_lines, {"status": status_expr}).selectExpr(
        "file_id",
        "fund_id",
        "status",
        "IF(status = 'ok', day, NULL) AS price_date",
        "IF(status = 'ok', fields.original_label, NULL) AS original_label",
        "IF(status = 'ok', price, NULL) AS navpu_value",
        "line_index",
        "IF(status = 'ok', NULL, line) AS bad_line",
    )


def get_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their line index and raw text."""
    return lines.filter("status <> 'ok'").select(
        "file_id", "fund_id", "line_index", "status", "bad_line"
    )


def extract_prices(lines: DataFrame) -> DataFrame:
    """Deduplicate valid lines by fund and date, keeping the highest price and breaking ties by smallest label."""
    dedup_window = Window.partitionBy("fund_id", "price_date").orderBy(
        F.desc_nulls_last("navpu_value"), F.asc_nulls_last("original_label")
    )
    ranked = lines.filter("status = 'ok'").withColumn(
        "place", F.row_number().over(dedup_window)
    )
    return ranked.filter("place = 1").select(
        "fund_id", "price_date", "original_label", "navpu_value"
    )
