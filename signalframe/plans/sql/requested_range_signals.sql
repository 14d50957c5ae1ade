WITH series AS (
  SELECT *, request_id AS series_id, price_date AS sort_key, price_date AS moment, navpu_value AS p
  FROM {{date_range_scan}}
)
SELECT request_id, fund_id, price_date, original_label, navpu_value,
  buy, buy_strength, price_change, ma_7, ma_30, rsi, buy_reason, future_return_7d, future_return_30d
FROM {{signals_of_series}}
