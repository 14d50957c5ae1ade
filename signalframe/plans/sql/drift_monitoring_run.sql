WITH findings AS (
  SELECT fund_id, ks_statistic, coalesce(drifted, false) AS drifted, coalesce(n_predictions, 0) AS n_predictions,
    accuracy, coalesce(accuracy < 0.8, false) AS degraded
  FROM (SELECT * FROM {{drift_test}} WHERE feature = 'price_change')
  FULL JOIN (
    SELECT fund_id, count(*) AS n_predictions, avg(hit) AS accuracy
    FROM {{usable_predictions}}
    WHERE served_at >= DATE '2021-10-01'
    GROUP BY fund_id
  ) USING (fund_id)
)
SELECT *, drifted OR degraded AS retrain,
  CASE
    WHEN drifted AND degraded THEN 'drift; accuracy'
    WHEN drifted THEN 'drift'
    WHEN degraded THEN 'accuracy'
    ELSE ''
  END AS reason
FROM findings
