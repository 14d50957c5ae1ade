-- The signal table of prices(fund_id, price_date, original_label, navpu_value).
WITH series AS (
  SELECT *, fund_id AS series_id, price_date AS sort_key, price_date AS moment, navpu_value AS p FROM prices
)
SELECT fund_id, price_date, original_label, navpu_value,
  buy, buy_strength, price_change, ma_7, ma_30, rsi, buy_reason, future_return_7d, future_return_30d
FROM {{signals_of_series}}
