"""Continuous retraining: score, monitor, retrain and promote models within a running streaming query."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from signalframe.config import DEFAULTS, Settings
from signalframe.functions.numeric import double_literal, safe_divide
from signalframe.functions.text import day
from signalframe.models.linear import MODEL_SCHEMA, LinearModel
from signalframe.models.per_fund import (
    accuracy_per_fund,
    fit_history_models,
    score_histories,
)
from signalframe.models.scoring import LABEL, PREDICTION_COLUMNS, add_prediction
from signalframe.operators.drift import detect_fund_drift
from signalframe.operators.history import DAY_KEY, PRICE_COLUMNS
from signalframe.operators.incremental import days_after, first_days
from signalframe.operators.monitoring import (
    compute_group_accuracy,
    decide_retraining,
    get_valid_predictions,
)
from signalframe.operators.packed import select_split, pack_histories, unpack_histories
from signalframe.operators.relational import (
    aggregate,
    get_shuffle_partitions,
    spread,
    with_columns,
)
from signalframe.operators.signals import signal_table
from signalframe.operators.splitting import add_split_column
from signalframe.sources.keyed_table import KeyedTable
from signalframe.sources.tables import create_small_table
from signalframe.sources.workspace import Workspace, cached
from signalframe.stores import PriceStore

# The version of the shared production model. A per-fund model fitted in batch n has version n + 1.
PRODUCTION_VERSION = 0

# State for each fund: its per-fund serving model, if any, and the monitoring counters since its last retraining.
_STATE_SCHEMA = f"fund_id BIGINT, version BIGINT, {MODEL_SCHEMA}, watched_since DATE, n_predictions BIGINT, n_correct BIGINT"


class RetrainingLoop:
    """Serves each fund with the production model until a per-fund model outperforms it.

    For the funds affected by a batch of prices and reported outcomes, the loop

    1. scores the new and corrected days with the fund's serving model;
    2. checks price changes since the fund's last retraining for drift, and the serving model for degraded accuracy;
    3. retrains the flagged funds and compares the new and serving models on the same held-out rows;
    4. promotes the new model if it is more accurate, effective from the next batch.

    Each model is monitored only on its own predictions. The production model is evaluated against its outcomes in the
    prediction log, and a per-fund model by comparing its predictions from this loop with the rule-based labels.

    Fund state is committed last and atomically, so a replayed batch produces the same decisions.
    """

    def __init__(
        self,
        store: PriceStore,
        production_model: LinearModel | None,
        settings: Settings = DEFAULTS,
    ):
        self.predictions = KeyedTable(store.workspace, "loop_predictions", DAY_KEY)
        self._store = store
        self._workspace = store.workspace
        self._scratch = Workspace(store.workspace.spark)
        self._production = production_model
        self._settings = settings
        self._state = KeyedTable(store.workspace, "loop_state", ["fund_id"])
        self._state.create_if_absent(
            lambda: create_small_table(store.workspace.spark, [], _STATE_SCHEMA)
        )

    def writer(self, updates: DataFrame, prediction_log: DataFrame) -> DataStreamWriter:
        """Union both streams into a single query so that they share batches and a checkpoint."""
        events = updates.selectExpr("struct(*) AS price").unionByName(
            get_valid_predictions(prediction_log).selectExpr("struct(*) AS report"),
            allowMissingColumns=True,
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Materialize the batch: self-joins miss its cache and would rerun the stream's deduplication.
            saved_batch = self._scratch.save(batch_df, "events")
            prices, outcomes = (
                saved_batch.filter(f"{column} IS NOT NULL").select(f"{column}.*")
                for column in batch_df.columns
            )
            self.process(prices, outcomes, batch_id)

        return events.writeStream.foreachBatch(process_batch)

    def process(self, updates: DataFrame, outcomes: DataFrame, batch_id: int) -> None:
        """Run one iteration of the loop on price updates and valid, deduplicated prediction outcomes."""
        self._store.merge(updates)
        if self._state.properties().get("batch_id") == batch_id:
            return
        staging = self._workspace.folder("loop_batch")
        fund_state = staging.save(self._touched_funds(updates, outcomes), "funds")
        labelled_prices = self._scratch.save_in_buckets(
            self._labelled_days(fund_state),
            "days",
            "fund_id",
            get_shuffle_partitions(fund_state),
        )
        self._serve(labelled_prices, fund_state)
        monitoring_results = staging.save(
            self._watch(labelled_prices, fund_state), "findings"
        )
        new_models, decisions = self._retrain(
            labelled_prices, fund_state, monitoring_results, batch_id
        )
        self._state.upsert(
            _compute_next_state(
                fund_state, decisions, new_models, days_after(labelled_prices)
            ),
            {"batch_id": batch_id},
        )

    def decisions(self) -> DataFrame:
        """Return the monitoring results, action taken, and previous and next model versions per batch and fund."""
        decision_log = self._workspace.load("loop_decisions")
        return decision_log.selectExpr(
            "bigint(batch_id) AS batch_id", *decision_log.drop("batch_id").columns
        )

    def _touched_funds(self, updates: DataFrame, outcomes: DataFrame) -> DataFrame:
        """Return the affected funds' state with updated outcome counts and their earliest updated date as ``since``."""
        monitoring = self._settings.monitoring
        production_outcomes = outcomes.filter(
            outcomes.model_id == (self._production and self._production.model_id)
        )
        outcome_counts = compute_group_accuracy(
            production_outcomes, ["fund_id"], monitoring.accuracy_threshold
        ).selectExpr(
            "fund_id", "n_predictions AS new_predictions", "n_correct AS new_correct"
        )
        affected_funds = first_days(updates).join(outcome_counts, "fund_id", "full")
        return with_columns(
            affected_funds.join(
                self._state.read(buckets_of=affected_funds), "fund_id", "left"
            ),
            {
                "version": f"coalesce(version, {PRODUCTION_VERSION})",
                "watched_since": f"coalesce(watched_since, {day(monitoring.period_start)})",
                "n_predictions": "coalesce(n_predictions, 0) + coalesce(new_predictions, 0)",
                "n_correct": "coalesce(n_correct, 0) + coalesce(new_correct, 0)",
            },
        )

    def _labelled_days(self, fund_state: DataFrame) -> DataFrame:
        """Return the funds' prices with price change, label and split columns, the input to every step of a batch."""
        prices = self._store.table.read(buckets_of=fund_state).select(*PRICE_COLUMNS)
        signals = signal_table(
            spread(prices.join(fund_state, "fund_id", "left_semi")),
            rules=self._settings.rules,
        )
        labelled_prices = add_split_column(signals, self._settings.training.train_share)
        return labelled_prices.select(
            *DAY_KEY, "navpu_value", "price_change", LABEL, "split"
        )

    def _serve(self, labelled_prices: DataFrame, fund_state: DataFrame) -> None:
        start_dates = fund_state.filter("since IS NOT NULL").select("fund_id", "since")
        updated_histories = pack_histories(
            labelled_prices.drop("price_change", "split").join(start_dates, "fund_id"),
            "price_date >= since",
        )
        predictions = self._score(updated_histories, fund_state).join(
            fund_state.select("fund_id", "version"), "fund_id"
        )
        self.predictions.upsert(
            predictions.select(*DAY_KEY, "version", *PREDICTION_COLUMNS)
        )

    def _score(self, histories: DataFrame, fund_state: DataFrame) -> DataFrame:
        """Score the selected days with each fund's serving model. Predictions are null if there is no model."""
        per_fund_predictions = score_histories(
            histories, fund_state.filter(f"version != {PRODUCTION_VERSION}")
        )
        production_features = unpack_histories(
            histories.join(
                fund_state.filter(f"version = {PRODUCTION_VERSION}"),
                "fund_id",
                "left_semi",
            )
        )
        probability_expr = (
            self._production.probability() if self._production else "double(NULL)"
        )
        return per_fund_predictions.union(
            add_prediction(production_features, probability_expr).select(
                *per_fund_predictions.columns
            )
        )

    def _watch(self, labelled_prices: DataFrame, fund_state: DataFrame) -> DataFrame:
        monitoring = self._settings.monitoring
        signals = labelled_prices.join(
            fund_state.select("fund_id", "version", "watched_since"), "fund_id"
        )
        is_current = "price_date >= watched_since"
        drift = detect_fund_drift(
            signals, ["price_change"], is_current, monitoring.ks_coefficient
        )

        per_fund_predictions = self.predictions.read(buckets_of=fund_state).filter(
            f"version != {PRODUCTION_VERSION}"
        )
        count_exprs = {
            "n_predictions": "count(*)",
            "n_correct": f"count_if(predicted = {LABEL})",
        }
        per_fund_counts = aggregate(
            signals.filter(is_current).join(
                per_fund_predictions, [*DAY_KEY, "version"]
            ),
            ["fund_id"],
            count_exprs,
        )
        production_counts = fund_state.filter(f"version = {PRODUCTION_VERSION}").select(
            *per_fund_counts.columns
        )
        below_threshold = f"n_predictions >= {monitoring.min_outcomes} AND accuracy < {double_literal(monitoring.accuracy_threshold)}"
        accuracy = production_counts.union(per_fund_counts).selectExpr(
            "fund_id",
            "n_predictions",
            f"{safe_divide('n_correct', 'n_predictions')} AS accuracy",
            f"{below_threshold} AS below_threshold",
        )
        return decide_retraining(drift, accuracy).join(
            fund_state.select("fund_id", "version"), "fund_id"
        )

    def _retrain(
        self,
        labelled_prices: DataFrame,
        fund_state: DataFrame,
        monitoring_results: DataFrame,
        batch_id: int,
    ) -> tuple[DataFrame, DataFrame]:
        """Retrain the flagged funds, then save and return the new models and every fund's promotion decision."""
        flagged_prices = labelled_prices.drop("price_change").join(
            monitoring_results.filter("retrain"), "fund_id", "left_semi"
        )
        with cached(pack_histories(flagged_prices)) as histories:
            train = select_split(histories, "train")
            test = select_split(histories, "test")
            models = self._workspace.record(
                fit_history_models(train), "loop_models", version=batch_id + 1
            )
            serving_accuracy = accuracy_per_fund(
                self._score(test, fund_state), "serving_accuracy"
            )
            new_accuracy = accuracy_per_fund(
                score_histories(test, models), "new_accuracy"
            )
            decisions = _decide_promotions(
                monitoring_results.join(serving_accuracy, "fund_id", "left").join(
                    new_accuracy, "fund_id", "left"
                ),
                batch_id + 1,
            )
            return models, self._workspace.record(
                decisions, "loop_decisions", batch_id=batch_id
            )


def _decide_promotions(model_comparisons: DataFrame, new_version: int) -> DataFrame:
    action_expr = """CASE WHEN NOT retrain THEN 'none'
                     WHEN new_accuracy IS NULL THEN 'skipped'
                     WHEN new_accuracy <= serving_accuracy THEN 'kept'
                     ELSE 'switched' END"""
    next_version_expr = f"IF(action = 'switched', {new_version}L, version)"
    return model_comparisons.selectExpr(
        "*", f"{action_expr} AS action", f"{next_version_expr} AS next_version"
    )


def _compute_next_state(
    fund_state: DataFrame,
    decisions: DataFrame,
    new_models: DataFrame,
    next_start_dates: DataFrame,
) -> DataFrame:
    """Return each fund's next state. Retraining resets monitoring so that the same data cannot trigger it again."""
    joined = (
        fund_state.drop("since")
        .join(decisions.select("fund_id", "retrain", "next_version"), "fund_id")
        .join(
            new_models.selectExpr("fund_id", "(intercept, terms) AS new_model"),
            "fund_id",
            "left",
        )
        .join(next_start_dates, "fund_id", "left")
    )
    return joined.selectExpr(
        "fund_id",
        "next_version AS version",
        "IF(next_version = version, intercept, new_model.intercept) AS intercept",
        "IF(next_version = version, terms, new_model.terms) AS terms",
        "IF(retrain, coalesce(since, watched_since), watched_since) AS watched_since",
        "IF(retrain, 0, n_predictions) AS n_predictions",
        "IF(retrain, 0, n_correct) AS n_correct",
    )
