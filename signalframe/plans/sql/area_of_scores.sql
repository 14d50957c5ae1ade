-- The area under the ROC curve of each subject in scores(subject, score, outcome), by the rank-sum formula.
WITH ranked AS (
  SELECT *,
    rank() OVER (PARTITION BY subject ORDER BY score) + (count(*) OVER (PARTITION BY subject, score) - 1) / 2 AS midrank
  FROM scores
)
SELECT subject, count(*) FILTER (outcome = 1) AS n_positive, count(*) FILTER (outcome = 0) AS n_negative,
  (sum(midrank * outcome) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS roc_auc
FROM ranked
GROUP BY subject
