WITH pairs AS (SELECT short_rows, unnest([30, 90]) AS long_rows FROM unnest([3, 7, 14, 21]) AS shorts(short_rows)),
gaps AS (
  SELECT *,
    CASE WHEN count(navpu_value) OVER (w ROWS long_rows - 1 PRECEDING) = long_rows THEN
      avg(navpu_value) OVER (w ROWS short_rows - 1 PRECEDING) - avg(navpu_value) OVER (w ROWS long_rows - 1 PRECEDING)
    END AS gap
  FROM (SELECT *, unnest((SELECT list(pairs) FROM pairs), recursive := true) FROM {{buy_signals}})
  WINDOW w AS (PARTITION BY short_rows, long_rows, fund_id ORDER BY price_date)
), crosses AS (
  SELECT * FROM gaps
  QUALIFY gap > 1e-9 AND lag(gap) OVER (PARTITION BY short_rows, long_rows, fund_id ORDER BY price_date) <= 1e-9
)
SELECT short_rows, long_rows, count(fund_id) AS n_crosses, count(DISTINCT fund_id) AS n_funds,
  count(future_return_30d) AS n_returns, avg(future_return_30d) AS mean_return
FROM pairs LEFT JOIN crosses USING (short_rows, long_rows)
GROUP BY short_rows, long_rows
