-- What validate_model returns, without the wording of its warning.
WITH scored AS (SELECT * FROM {{test_scores}} SEMI JOIN {{production_model}} USING (model_id)),
areas AS (
  SELECT fund_id, avg((1 + sign(round(p.probability, 6) - round(n.probability, 6))) / 2) AS roc_auc
  FROM scored p JOIN scored n USING (fund_id)
  WHERE p.buy = 1 AND n.buy = 0
  GROUP BY fund_id
)
SELECT fund_id, model_id, count(*) AS n_test, avg((predicted = buy)::INT) AS accuracy,
  avg(buy) FILTER (predicted = 1) AS precision_score, avg(predicted) FILTER (buy = 1) AS recall_score,
  2 * sum(predicted * buy) / nullif(sum(predicted + buy), 0) AS f1_score, roc_auc, accuracy >= 0.8 AS meets_threshold
FROM scored LEFT JOIN areas USING (fund_id)
GROUP BY fund_id, model_id, roc_auc
