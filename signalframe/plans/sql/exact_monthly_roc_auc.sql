-- The area that approx_roc_auc estimates.
WITH scores AS (
  SELECT struct_pack(model_id, month_start := date_trunc('month', served_at)::DATE) AS subject, score, outcome
  FROM {{usable_predictions}}
)
SELECT subject.model_id, subject.month_start, * EXCLUDE (subject) FROM {{area_of_scores}}
