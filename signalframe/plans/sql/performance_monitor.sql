WITH months AS (
  SELECT fund_id, date_trunc('month', served_at)::DATE AS month_start, count(*) AS n_predictions, avg(hit) AS accuracy,
    accuracy < 0.8 AS below_threshold
  FROM {{usable_predictions}}
  GROUP BY fund_id, month_start
), runs AS (
  SELECT *,
    12 * year(month_start) + month(month_start)
      - row_number() OVER (PARTITION BY fund_id, below_threshold ORDER BY month_start) AS run
  FROM months
)
SELECT * EXCLUDE (run),
  if(below_threshold, row_number() OVER (PARTITION BY fund_id, below_threshold, run ORDER BY month_start), 0)::INT
    AS months_below
FROM runs
