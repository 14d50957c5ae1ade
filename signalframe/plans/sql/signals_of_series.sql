-- Indicators, rules and forward returns of series(series_id, sort_key, moment, p, ...).
WITH filled AS (
  SELECT *,
    row_number() OVER w AS row_count,
    last_value(p IGNORE NULLS) OVER (w ROWS UNBOUNDED PRECEDING) AS q,
    lag(p) OVER w AS previous_price,
    p - lag(p) OVER w AS price_diff
  FROM series
  WINDOW w AS (PARTITION BY series_id ORDER BY sort_key)
), measured AS (
  SELECT *,
    q / nullif(lag(q, 1) OVER w, 0) - 1 AS price_change,
    q / nullif(lag(q, 7) OVER w, 0) - 1 AS price_change_7d,
    q / nullif(lag(q, 30) OVER w, 0) - 1 AS price_change_30d,
    CASE WHEN count(p) OVER (w ROWS 6 PRECEDING) = 7 THEN avg(p) OVER (w ROWS 6 PRECEDING) END AS ma_7,
    CASE WHEN count(p) OVER (w ROWS 29 PRECEDING) = 30 THEN avg(p) OVER (w ROWS 29 PRECEDING) END AS ma_30,
    CASE WHEN count(p) OVER (w ROWS 89 PRECEDING) = 90 THEN avg(p) OVER (w ROWS 89 PRECEDING) END AS ma_90,
    CASE WHEN count(p) OVER (w ROWS 29 PRECEDING) = 30 THEN min(p) OVER (w ROWS 29 PRECEDING) END AS low_30,
    CASE WHEN count(p) OVER (w ROWS 29 PRECEDING) = 30 THEN max(p) OVER (w ROWS 29 PRECEDING) END AS high_30,
    CASE WHEN row_count >= 14 THEN avg(greatest(price_diff, 0)) OVER (w ROWS 13 PRECEDING) END AS avg_gain,
    CASE WHEN row_count >= 14 THEN avg(greatest(-price_diff, 0)) OVER (w ROWS 13 PRECEDING) END AS avg_loss,
    lead(p, 7) OVER w / nullif(p, 0) - 1 AS future_return_7d,
    lead(p, 30) OVER w / nullif(p, 0) - 1 AS future_return_30d
  FROM filled
  WINDOW w AS (PARTITION BY series_id ORDER BY sort_key)
), flagged AS (
  SELECT *,
    if(ma_7 - ma_30 > 1e-9 AND lag(ma_7 - ma_30) OVER w <= 1e-9, 1, 0) AS golden_cross,
    if(rsi - 35 > 1e-9 AND lag(rsi) OVER w - 30 <= 1e-9, 1, 0) AS rsi_oversold_recovery,
    if(price_change_7d + 0.05 < -1e-9 AND price_change - 0.02 > 1e-9, 1, 0) AS dip_recovery,
    if((p - low_30) / nullif(low_30, 0) - 0.02 < -1e-9, 1, 0) AS near_support,
    if(p - ma_7 > 1e-9 AND p - ma_30 > 1e-9 AND p - ma_90 > 1e-9 AND price_change_7d - 0.02 > 1e-9, 1, 0) AS uptrend,
    if(row_number() OVER (PARTITION BY series_id, date_trunc('month', moment) ORDER BY sort_key) = 1, 1, 0) AS dca
  FROM (SELECT *, 100 * avg_gain / nullif(avg_gain + avg_loss, 0) AS rsi FROM measured)
  WINDOW w AS (PARTITION BY series_id ORDER BY sort_key)
)
SELECT * EXCLUDE (series_id, sort_key, moment, p, q, row_count),
  greatest(golden_cross, rsi_oversold_recovery, dip_recovery, if(rsi - 50 < -1e-9, near_support, 0), uptrend, dca)
    AS buy,
  golden_cross + rsi_oversold_recovery + dip_recovery + near_support + uptrend + dca AS buy_strength,
  concat_ws(
    '; ',
    if(golden_cross = 1, 'Golden Cross', NULL),
    if(rsi_oversold_recovery = 1, 'RSI Recovery', NULL),
    if(dip_recovery = 1, 'Dip Recovery', NULL),
    if(near_support = 1, 'Near Support', NULL),
    if(uptrend = 1, 'Strong Uptrend', NULL),
    if(dca = 1, 'DCA Signal', NULL)
  ) AS buy_reason
FROM flagged
