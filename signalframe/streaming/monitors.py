"""Streaming monitors for daily accuracy and drift.

Neither stream sets a watermark, so late rows always count toward their event date and duplicates are detected
regardless of delay. Deduplication state is evenly distributed across Spark's state store, on disk by default.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from signalframe.functions.numeric import double_literal
from signalframe.operators.intraday import get_valid_ticks
from signalframe.operators.monitoring import (
    compute_group_accuracy,
    get_valid_predictions,
)
from signalframe.operators.relational import aggregate, with_columns
from signalframe.operators.skew import salted_join
from signalframe.sources.keyed_table import KeyedTable
from signalframe.sources.workspace import Workspace

ACCURACY_KEY = ["model_id", "served_date"]
DRIFT_KEY = ["fund_id", "quote_date"]


def monitor_accuracy(
    prediction_log: DataFrame, accuracy_table: KeyedTable, threshold: float
) -> DataStreamWriter:
    """Upsert each model's daily accuracy into ``accuracy_table``. Rows with ``below_threshold`` are open alerts."""
    predictions = with_columns(
        get_valid_predictions(prediction_log),
        {"served_date": "CAST(served_at AS DATE)"},
    )
    writer = compute_group_accuracy(
        predictions, ACCURACY_KEY, threshold
    ).writeStream.outputMode("update")
    return writer.foreachBatch(lambda batch_df, _: accuracy_table.upsert(batch_df))


def monitor_drift(
    ticks: DataFrame,
    baseline: DataFrame,
    drift_table: KeyedTable,
    threshold: float = 3.0,
) -> DataStreamWriter:
    """Track each fund's daily price z-scores in ``drift_table``, using its baseline ``mean`` and ``scale``.

    Each batch is materialized first, because self-joins on a batch miss its cache and would rerun the deduplication.
    """
    scratch = Workspace(ticks.sparkSession)
    return get_valid_ticks(ticks).writeStream.foreachBatch(
        lambda batch_df, batch_id: update_drift_stats(
            scratch.save(batch_df, "ticks"), batch_id, baseline, drift_table, threshold
        )
    )


def update_drift_stats(
    ticks: DataFrame,
    batch_id: int,
    baseline: DataFrame,
    drift_table: KeyedTable,
    threshold: float,
) -> None:
    """Add new ticks to the daily totals. Each row stores its last batch ID, so replays are not double-counted."""
    exceeds_threshold = f"> {double_literal(threshold)}"
    agg_exprs = {
        "n_ticks": "count(*)",
        "n_outside": f"count_if(abs(shift) {exceeds_threshold})",
        "total_shift": "sum(shift)",
    }
    z_scores = salted_join(ticks, baseline, ["fund_id"], "tick_id").selectExpr(
        "fund_id",
        "CAST(quoted_at AS DATE) AS quote_date",
        "(price - mean) / scale AS shift",
    )
    totals = aggregate(z_scores, DRIFT_KEY, agg_exprs | {"last_batch": f"{batch_id}L"})
    if drift_table.exists():
        existing_totals = (
            drift_table.read(buckets_of=ticks)
            .join(totals, DRIFT_KEY, "left_semi")
            .select(*totals.columns)
        )
        merge_exprs = {name: f"sum({name})" for name in agg_exprs} | {
            "last_batch": "max(last_batch)",
            "is_new": f"count_if(last_batch = {batch_id}) = 1",
        }
        totals = (
            aggregate(totals.union(existing_totals), DRIFT_KEY, merge_exprs)
            .filter("is_new")
            .drop("is_new")
        )
    mean_shift = "total_shift / n_ticks"
    drift_table.upsert(
        with_columns(
            totals,
            {
                "mean_shift": mean_shift,
                "drifted": f"abs({mean_shift}) {exceeds_threshold}",
            },
        )
    )
