"""Global row numbers and running totals over ordered data that is too large for one task."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from signalframe.functions.windows import Series
from signalframe.operators.relational import (
    aggregate,
    get_shuffle_partitions,
    with_columns,
)
from signalframe.sources.workspace import materialize

POSITION_COLUMN = "_position"
_PARTITION_COLUMN = "_slice"


class NumberedRows(NamedTuple):
    """A DataFrame with ``POSITION_COLUMN``, and the number of consecutive rows per task for an even distribution."""

    rows: DataFrame
    rows_per_task: int


def add_global_row_numbers(rows: DataFrame, order: Sequence[str]) -> NumberedRows:
    """Assign zero-based global row numbers by ``order``, which must have no ties.

    Rows are range-partitioned into roughly equal partitions, numbered within each, then offset. The partitions are
    materialized because range boundaries are sampled and would change on recomputation. Only each partition's first ID
    and row count are collected to the driver.
    """
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    partitioned = materialize(
        with_columns(
            ordered,
            {
                _PARTITION_COLUMN: "spark_partition_id()",
                POSITION_COLUMN: "monotonically_increasing_id()",
            },
        )
    )
    stats = sorted(
        aggregate(
            partitioned,
            [_PARTITION_COLUMN],
            {"first": f"min({POSITION_COLUMN})", "size": "count(*)"},
        ).collect()
    )
    offsets = [0] * (stats[-1][_PARTITION_COLUMN] + 1 if stats else 1)
    cumulative_rows = 0
    for partition_id, first_id, row_count in stats:
        offsets[partition_id] = cumulative_rows - first_id
        cumulative_rows += row_count
    position_expr = f"{POSITION_COLUMN} + array({', '.join(f'{offset}L' for offset in offsets)})[{_PARTITION_COLUMN}]"
    numbered = with_columns(partitioned, {POSITION_COLUMN: position_expr}).drop(
        _PARTITION_COLUMN
    )
    return NumberedRows(numbered, cumulative_rows // get_shuffle_partitions(rows) + 1)


def running_totals(
    rows: DataFrame, keys: Sequence[str], order: str, counts: Sequence[str]
) -> DataFrame:
    """Add per-group ``running_<count>`` and ``total_<count>`` for each count column. Group size must be bounded."""
    series = Series(tuple(keys), (order,))
    return with_columns(
        rows,
        {f"running_{count}": series.running(f"sum({count})") for count in counts}
        | {f"total_{count}": series.overall(f"sum({count})") for count in counts},
    )


def sliced_running_totals(
    rows: DataFrame, keys: Sequence[str], order: str, counts: Sequence[str]
) -> DataFrame:
    """Compute ``running_totals`` for groups of any size.

    Each group is range-partitioned by ``order``. Each partition gets an offset row holding the sums of the preceding
    partitions and the group totals. A task therefore processes at most one partition of a group, or one row per partition.
    """
    partitioned = materialize(
        with_columns(
            rows.repartitionByRange(*keys, order),
            {_PARTITION_COLUMN: "spark_partition_id()"},
        )
    )
    partition_series = Series((*keys, _PARTITION_COLUMN), ("_own", order))
    partition_totals = aggregate(
        partitioned, partition_series.keys, {count: f"sum({count})" for count in counts}
    )
    offset_rows = with_columns(
        running_totals(partition_totals, keys, _PARTITION_COLUMN, counts),
        {"_own": "false"} | {count: f"running_{count} - {count}" for count in counts},
    )
    with_offsets = with_columns(partitioned, {"_own": "true"}).unionByName(
        offset_rows, allowMissingColumns=True
    )
    with_totals = with_columns(
        with_offsets.repartitionById(get_shuffle_partitions(rows), _PARTITION_COLUMN),
        {
            f"running_{count}": partition_series.running(f"sum({count})")
            for count in counts
        }
        | {
            f"total_{count}": partition_series.forward_fill(f"total_{count}")
            for count in counts
        },
    )
    return with_totals.filter("_own").drop("_own", _PARTITION_COLUMN)
