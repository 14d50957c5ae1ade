-- Each run's complete candidates with their score and place.
WITH attempts AS (
  SELECT * FROM tuning_trials
  QUALIFY row_number() OVER (
    PARTITION BY fund_id, run_id, model_family, params, fold ORDER BY logged_at DESC, trial_id DESC
  ) = 1
), complete AS (
  SELECT fund_id, run_id, model_family, params, round(avg(fold_auc), 9) AS cv_score
  FROM attempts
  WHERE fold BETWEEN 0 AND 4 AND isfinite(fold_auc) AND fold_auc BETWEEN 0 AND 1
  GROUP BY fund_id, run_id, model_family, params
  HAVING count(*) = 5
)
SELECT *, count(*) OVER run AS n_candidates, max(cv_score) OVER run AS best_score,
  row_number() OVER (run ORDER BY cv_score DESC, model_family, params) AS place
FROM complete
WINDOW run AS (PARTITION BY fund_id, run_id)
