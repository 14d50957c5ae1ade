"""Incremental scoring of new trading days as their prices arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from signalframe.models.linear import LinearModel, score_features
from signalframe.models.scoring import PREDICTION_COLUMNS
from signalframe.operators.history import (
    DAY_KEY,
    FETCH_PRECEDENCE,
    PRICE_COLUMNS,
    clean_fetches,
)
from signalframe.operators.incremental import (
    INPUT_LOOKBACK,
    days_after,
    first_days,
    keep_recent,
    model_inputs_since,
)
from signalframe.operators.relational import latest_per_key
from signalframe.sources.keyed_table import KeyedTable
from signalframe.sources.workspace import Workspace, cached


class NewDayScorer:
    """Scores the days after a stored price history, ignoring corrections to that history.

    Only the lookback window of each fund's history is retained, and each batch reads only the buckets for its funds.
    A late or revised price for a new day triggers rescoring of that day and all later days.
    """

    def __init__(
        self, workspace: Workspace, history: DataFrame, model: LinearModel | None
    ):
        self.predictions = KeyedTable(workspace, "live_predictions", DAY_KEY)
        self._new_days = KeyedTable(workspace, "new_days", DAY_KEY)
        self._recent = KeyedTable(workspace, "recent_history", DAY_KEY)
        self._recent.create_if_absent(
            lambda: keep_recent(history, INPUT_LOOKBACK).select(*PRICE_COLUMNS)
        )
        self._model = model

    def writer(self, updates: DataFrame) -> DataStreamWriter:
        return updates.writeStream.foreachBatch(
            lambda batch_df, _: self.process(batch_df)
        )

    def process(self, updates: DataFrame) -> None:
        latest_updates = latest_per_key(
            clean_fetches(updates), DAY_KEY, FETCH_PRECEDENCE
        )
        recent_history = self._recent.read(buckets_of=updates)
        updates_with_cutoff = latest_updates.join(
            days_after(recent_history), "fund_id", "left"
        )
        with cached(
            updates_with_cutoff.filter("since IS NULL OR price_date >= since").drop(
                "since"
            )
        ) as new_prices:
            self._new_days.merge(new_prices, FETCH_PRECEDENCE)
            prices = recent_history.union(
                self._new_days.read(buckets_of=new_prices).select(*PRICE_COLUMNS)
            )
            features = model_inputs_since(prices, first_days(new_prices))
            self.predictions.upsert(
                score_features(self._model, features).select(
                    *DAY_KEY, "model_id", *PREDICTION_COLUMNS
                )
            )
