"""Streaming jobs that maintain a daily price table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from signalframe.operators.history import (
    DAY_KEY,
    POINT_PRECEDENCE,
    PRICE_COLUMNS,
    get_undated_fetches,
)
from signalframe.operators.intraday import get_valid_ticks
from signalframe.operators.relational import aggregate, with_columns
from signalframe.sources.keyed_table import KeyedTable
from signalframe.sources.payloads import (
    add_price_date,
    parse_payloads,
    raw_prices,
    rejected_payloads,
)
from signalframe.sources.workspace import Workspace, cached


def ingest_payloads(
    payloads: DataFrame, price_table: KeyedTable, quarantine: Workspace
) -> DataStreamWriter:
    """Merge price points from incoming payloads into ``price_table``. Late payloads never overwrite newer data."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_payloads(batch_df)) as parsed, cached(
            add_price_date(raw_prices(parsed))
        ) as points:
            quarantine.record(
                rejected_payloads(parsed), "rejected_payloads", batch=batch_id
            )
            quarantine.record(
                get_undated_fetches(points), "unreadable_points", batch=batch_id
            )
            valid_points = points.filter("price_date IS NOT NULL").select(
                *PRICE_COLUMNS, *POINT_PRECEDENCE
            )
            price_table.merge(valid_points, POINT_PRECEDENCE)

    return payloads.writeStream.foreachBatch(process_batch)


def compute_daily_closes(ticks: DataFrame) -> DataFrame:
    """Return the last valid tick per fund and day. Supports both batch and streaming input."""
    daily_agg = aggregate(
        with_columns(get_valid_ticks(ticks), {"price_date": "CAST(quoted_at AS DATE)"}),
        DAY_KEY,
        {"last": "max((quoted_at, tick_id, price))", "n_ticks": "count(*)"},
    )
    return daily_agg.selectExpr(
        *DAY_KEY, "last.price AS navpu_value", "last.quoted_at AS closed_at", "n_ticks"
    )


def upsert_daily_closes(ticks: DataFrame, closes_table: KeyedTable) -> DataStreamWriter:
    """Upsert daily closes into ``closes_table``. No watermark is set, so late ticks always count toward their date."""
    return (
        compute_daily_closes(ticks)
        .writeStream.outputMode("update")
        .foreachBatch(lambda batch_df, _: closes_table.upsert(batch_df))
    )
