"""Helpers for building small test tables."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from signalframe.sources.tables import SCHEMAS, create_small_table

FIRST_DAY = date(2024, 1, 15)


def make_price_table(
    spark: SparkSession, *histories: Sequence[float | None], first_day: date = FIRST_DAY
) -> DataFrame:
    """Build a price DataFrame with one fund per history (IDs start at 0) and one row per calendar day."""
    rows = (
        (fund_id, first_day + timedelta(index), price)
        for fund_id, history in enumerate(histories)
        for index, price in enumerate(history)
    )
    return create_small_table(
        spark, rows, "fund_id BIGINT, price_date DATE, navpu_value DOUBLE"
    )


def random_walk(length: int, seed: int, volatility: float = 0.02) -> list[float]:
    """Generate prices rounded to four decimals, volatile enough to trigger every rule occasionally."""
    return (
        np.exp(np.random.default_rng(seed).normal(0, volatility, length).cumsum())
        .round(4)
        .tolist()
    )


def write_tables(
    output_dir: Path,
    rows_by_table: Mapping[str, Iterable[Sequence]],
    base: str | None = None,
) -> str:
    """Write all input tables as Parquet, appending the given rows to any from ``base``, and return the directory."""
    output_dir.mkdir(exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = pq.read_table(f"{base}/{name}.parquet").to_pylist() if base else []
        records += [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
