"""Model selection from the cross-validation scores logged by tuning runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from signalframe.operators.relational import aggregate, latest_per_key

RUN_KEY = ["fund_id", "run_id"]
CANDIDATE_KEY = ["model_family", "params"]


def compute_candidate_scores(trials: DataFrame, n_folds: int) -> DataFrame:
    """Compute ``cv_score`` for each run's candidates that have a valid score for every fold.

    Only the latest attempt of each fold counts, even if it failed.
    """
    attempts = trials.filter(f"fold BETWEEN 0 AND {n_folds - 1}")
    latest_attempts = latest_per_key(
        attempts, [*RUN_KEY, *CANDIDATE_KEY, "fold"], ["logged_at", "trial_id"]
    )
    scores = aggregate(
        latest_attempts.filter("fold_auc BETWEEN 0 AND 1"),
        [*RUN_KEY, *CANDIDATE_KEY],
        {"n_folds": "count(*)", "cv_score": "round(avg(fold_auc), 9)"},
    )
    return scores.filter(f"n_folds = {n_folds}").drop("n_folds")


def select_best_candidates(
    scores: DataFrame, keys: Sequence[str] = tuple(RUN_KEY)
) -> DataFrame:
    """Select each run's highest-scoring candidate, breaking ties by ascending ``model_family``, then ``params``."""
    best_expr = (
        "min_by((model_family, params, cv_score), (-cv_score, model_family, params))"
    )
    return aggregate(
        scores, keys, {"best": best_expr, "n_candidates": "count(*)"}
    ).select(*keys, "best.*", "n_candidates")


def build_leaderboard(scores: DataFrame) -> DataFrame:
    """Return each candidate's run count, win count, mean score and mean shortfall from the best score of each run."""
    winners = select_best_candidates(scores).selectExpr(
        *RUN_KEY, "(model_family, params) AS winner", "cv_score AS best_score"
    )
    return aggregate(
        scores.join(winners, RUN_KEY),
        CANDIDATE_KEY,
        {
            "n_runs": "count(*)",
            "n_wins": "count_if((model_family, params) = winner)",
            "mean_cv_score": "avg(cv_score)",
            "mean_shortfall": "avg(best_score - cv_score)",
        },
    )
