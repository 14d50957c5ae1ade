"""Window computations on series that are too long for one task."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from signalframe.functions.windows import Series
from signalframe.operators.ordering import POSITION_COLUMN, add_global_row_numbers
from signalframe.operators.relational import (
    aggregate,
    get_shuffle_partitions,
    with_columns,
)

BLOCK_COLUMN = "_block"


def apply_in_blocks(
    df: DataFrame,
    series: Series,
    transform: Callable[[DataFrame, Series], DataFrame],
    *,
    before: int,
    after: int = 0,
    forward_fill: bool = False,
) -> DataFrame:
    """Compute ``transform(df, series)`` in overlapping blocks, so no task has to hold a whole series.

    The sorted table is split into one equal-sized block per task, regardless of skew across series or time. Each block
    is padded with ``before`` preceding rows and ``after`` following rows, which must cover every row the transform
    reads. With ``forward_fill``, it also gets the last row with a non-null price before that overlap, however far
    back. The transform then runs unchanged on each block, and the overlap rows are dropped.
    """
    numbered, rows_per_task = add_global_row_numbers(df, series.identity)
    block_size = max(rows_per_task, before + after + 1)

    def block_id_expr(offset: int) -> str:
        return f"int(greatest({POSITION_COLUMN} + {offset}, 0) div {block_size})"

    blocks = numbered.selectExpr(
        "*",
        f"explode(sequence({block_id_expr(-after)}, {block_id_expr(before)})) AS {BLOCK_COLUMN}",
    )
    if forward_fill:
        blocks = blocks.unionByName(
            _get_last_priced_rows(numbered, series, f"{block_id_expr(before)} + 1")
        )
    transformed = transform(
        blocks.repartitionById(get_shuffle_partitions(df), BLOCK_COLUMN),
        series.split_by(BLOCK_COLUMN),
    )
    return transformed.filter(f"{BLOCK_COLUMN} = {block_id_expr(0)}").drop(
        BLOCK_COLUMN, POSITION_COLUMN
    )


def _get_last_priced_rows(
    numbered: DataFrame, series: Series, first_block_after_overlap: str
) -> DataFrame:
    """For each series and block, return the last row with a non-null price before the block's lookback overlap."""
    order_expr = f"IF({series.price} IS NULL, NULL, {POSITION_COLUMN})"
    last_row_fields = ", ".join(
        f"max_by({column}, {order_expr}) AS {column}" for column in numbered.columns
    )
    last_per_block = aggregate(
        with_columns(numbered, {BLOCK_COLUMN: first_block_after_overlap}),
        [*series.keys, BLOCK_COLUMN],
        {"priced": f"IF(count({series.price}) > 0, struct({last_row_fields}), NULL)"},
    )
    filled = with_columns(
        last_per_block,
        {"priced": Series(series.keys, (BLOCK_COLUMN,)).forward_fill("priced")},
    )
    return filled.filter("priced IS NOT NULL").select("priced.*", BLOCK_COLUMN)
