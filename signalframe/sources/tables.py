"""The input tables and their declared schemas."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_FETCHED_PRICES_SCHEMA = (
    "row_id BIGINT, fund_id BIGINT, price_date DATE, original_label STRING, navpu_value DOUBLE, "
    "fetched_at TIMESTAMP_NTZ"
)

SCHEMAS = {
    "nav_prices": _FETCHED_PRICES_SCHEMA,
    "price_updates": _FETCHED_PRICES_SCHEMA,
    "price_payloads": "payload_id BIGINT, fund_id BIGINT, fetched_at TIMESTAMP_NTZ, http_status INT, body STRING",
    "price_files": "file_id BIGINT, fund_id BIGINT, saved_at TIMESTAMP_NTZ, csv_text STRING",
    "price_ticks": "tick_id BIGINT, fund_id BIGINT, quoted_at TIMESTAMP_NTZ, price DOUBLE",
    "funds": "fund_id BIGINT, bank_id BIGINT, fund_name STRING",
    "range_requests": "request_id BIGINT, fund_id BIGINT, start_date DATE, end_date DATE, requested_at TIMESTAMP_NTZ",
    "model_registry": (
        "model_id BIGINT, model_stage STRING, registered_at TIMESTAMP_NTZ, intercept DOUBLE, "
        "terms ARRAY<STRUCT<feature: STRING, center: DOUBLE, spread: DOUBLE, weight: DOUBLE>>"
    ),
    "prediction_log": (
        "prediction_id BIGINT, model_id BIGINT, fund_id BIGINT, served_at TIMESTAMP_NTZ, score DOUBLE, outcome INT"
    ),
    "tuning_trials": (
        "trial_id BIGINT, run_id BIGINT, fund_id BIGINT, model_family STRING, params STRING, fold INT, "
        "fold_auc DOUBLE, logged_at TIMESTAMP_NTZ"
    ),
}

# Identifies a row's source file. A rewritten file is treated as a new file.
SOURCE_FILE_EXPR = "concat_ws(' ', _metadata.file_path, _metadata.file_size, unix_millis(_metadata.file_modification_time))"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which can be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame (e.g. model parameters) via Arrow, so Spark can read it without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
