SELECT model_id, served_at::DATE AS served_date, count(*) AS n_predictions, count(*) FILTER (hit = 1) AS n_correct,
  avg(hit) AS accuracy, accuracy < 0.8 AS below_threshold
FROM {{usable_predictions}}
GROUP BY model_id, served_date
