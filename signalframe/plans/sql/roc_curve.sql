SELECT DISTINCT model_id, score AS threshold,
  count(*) FILTER (outcome = 1) OVER from_here AS true_positives,
  count(*) FILTER (outcome = 0) OVER from_here AS false_positives,
  true_positives / nullif(count(*) FILTER (outcome = 1) OVER whole, 0) AS recall_score,
  false_positives / nullif(count(*) FILTER (outcome = 0) OVER whole, 0) AS false_positive_rate,
  true_positives / (true_positives + false_positives) AS precision_score
FROM {{usable_predictions}}
WINDOW whole AS (PARTITION BY model_id), from_here AS (PARTITION BY model_id ORDER BY score DESC)
