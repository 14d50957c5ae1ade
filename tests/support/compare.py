"""Helpers for comparing Spark results against DuckDB or other Spark results."""

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from signalframe.plans import sql
from signalframe.sources.tables import SCHEMAS


def run_sql(data_dir: str, statement_name: str) -> pa.Table:
    """Run one of the library's SQL statements in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return conn.sql(sql.load_statement(statement_name)).to_arrow_table()


def assert_tables_equal(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order.

    Floating-point values may differ by ``tolerance``. Any NaN fails the comparison.
    """
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            both_null = left.is_null().to_numpy() & right.is_null().to_numpy()
            is_equal = both_null | np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=tolerance
            )
        else:
            is_equal = np.array(
                [
                    a == b
                    for a, b in zip(left.to_pylist(), right.to_pylist(), strict=True)
                ],
                bool,
            )
        if not is_equal.all():
            first_mismatch = int(is_equal.argmin())
            raise AssertionError(
                f"{(~is_equal).sum()} rows differ in {name}, first {left[first_mismatch]} and {right[first_mismatch]} "
                f"in {actual.slice(first_mismatch, 1).to_pylist()}"
            )


def column(df: DataFrame, name: str, order: str = "price_date") -> list:
    """Collect the values of column ``name``, sorted by column ``order``."""
    return [
        value
        for _, value in sorted(df.select(order, name).collect(), key=lambda row: row[0])
    ]


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])
