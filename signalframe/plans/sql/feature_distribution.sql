SELECT date_trunc('month', price_date)::DATE AS month_start, feature, count(value) AS n_values,
  count(*) - count(value) AS n_missing, avg(value) AS mean, stddev_pop(value) AS deviation, min(value) AS min_value,
  quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
  max(value) AS max_value
FROM {{buy_signals}} UNPIVOT INCLUDE NULLS (value FOR feature IN (navpu_value, price_change, ma_7, ma_30, rsi))
GROUP BY month_start, feature
