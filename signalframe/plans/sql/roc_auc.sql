WITH scores AS (SELECT model_id AS subject, score, outcome FROM {{usable_predictions}})
SELECT subject AS model_id, * EXCLUDE (subject) FROM {{area_of_scores}}
