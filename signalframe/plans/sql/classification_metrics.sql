SELECT model_id, count(*) - count(hit) AS n_unusable,
  count(*) FILTER (hit = 1 AND outcome = 1) AS tp, count(*) FILTER (hit = 0 AND outcome = 0) AS fp,
  count(*) FILTER (hit = 1 AND outcome = 0) AS tn, count(*) FILTER (hit = 0 AND outcome = 1) AS fn,
  avg(hit) AS accuracy, tp / nullif(tp + fp, 0) AS precision_score, tp / nullif(tp + fn, 0) AS recall_score,
  2 * tp / nullif(2 * tp + fp + fn, 0) AS f1_score, coalesce(accuracy >= 0.8, false) AS meets_threshold
FROM (SELECT DISTINCT prediction_id, model_id FROM prediction_log)
LEFT JOIN {{usable_predictions}} USING (prediction_id, model_id)
GROUP BY model_id
