WITH rolling AS (
  SELECT *, CASE WHEN row_number() OVER w >= 50 THEN sum(hit) OVER (w ROWS 49 PRECEDING) / 50 END AS rolling_accuracy
  FROM {{usable_predictions}}
  WINDOW w AS (PARTITION BY fund_id ORDER BY served_at, prediction_id)
)
SELECT prediction_id, fund_id, served_at, rolling_accuracy
FROM rolling
QUALIFY rolling_accuracy < 0.8
  AND coalesce(lag(rolling_accuracy) OVER (PARTITION BY fund_id ORDER BY served_at, prediction_id), 1) >= 0.8
