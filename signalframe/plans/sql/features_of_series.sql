-- The rows of series(series_id, sort_key, moment, p, ...) with the ten features of each of the five horizons.
WITH gathered AS (
  SELECT *,
    last_value(p IGNORE NULLS) OVER (w ROWS UNBOUNDED PRECEDING) AS q,
    list(p) OVER (w ROWS horizon - 1 PRECEDING) AS frame
  FROM (SELECT *, unnest([3, 7, 14, 21, 30]) AS horizon FROM series)
  WINDOW w AS (PARTITION BY series_id, horizon ORDER BY sort_key)
), described AS (
  SELECT * EXCLUDE (frame),
    list_min(frame) AS support,
    list_max(frame) AS resistance,
    if(support = resistance, support, list_avg(frame)) AS ma,
    list_stddev_samp(frame) AS volatility
  FROM gathered
), carried AS (
  SELECT *, last_value(ma IGNORE NULLS) OVER (w ROWS UNBOUNDED PRECEDING) AS m
  FROM described
  WINDOW w AS (PARTITION BY series_id, horizon ORDER BY sort_key)
), by_horizon AS (
  SELECT series_id, sort_key, horizon,
    q / nullif(lag(q, horizon) OVER w, 0) - 1 AS pct_change,
    ma,
    support,
    resistance,
    (p - ma) / nullif(ma, 0) AS ma_distance,
    (p - support) / nullif(resistance - support, 0) AS sr_position,
    volatility,
    (p - support) / nullif(support, 0) AS price_vs_support,
    (p - resistance) / nullif(resistance, 0) AS price_vs_resistance,
    m / nullif(lag(m) OVER w, 0) - 1 AS ma_trend
  FROM carried
  WINDOW w AS (PARTITION BY series_id, horizon ORDER BY sort_key)
), side_by_side AS (
  SELECT series_id, sort_key,
    max(COLUMNS(* EXCLUDE (series_id, sort_key, horizon))) FILTER (horizon = 3) AS "\0_3d",
    max(COLUMNS(* EXCLUDE (series_id, sort_key, horizon))) FILTER (horizon = 7) AS "\0_7d",
    max(COLUMNS(* EXCLUDE (series_id, sort_key, horizon))) FILTER (horizon = 14) AS "\0_14d",
    max(COLUMNS(* EXCLUDE (series_id, sort_key, horizon))) FILTER (horizon = 21) AS "\0_21d",
    max(COLUMNS(* EXCLUDE (series_id, sort_key, horizon))) FILTER (horizon = 30) AS "\0_30d"
  FROM by_horizon
  GROUP BY series_id, sort_key
)
SELECT * EXCLUDE (series_id, sort_key, moment, p) FROM series JOIN side_by_side USING (series_id, sort_key)
