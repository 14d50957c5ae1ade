SELECT model_family, params, count(*) AS n_runs, count(*) FILTER (place = 1) AS n_wins, avg(cv_score) AS mean_cv_score,
  avg(best_score - cv_score) AS mean_shortfall
FROM {{ranked_candidates}}
GROUP BY model_family, params
