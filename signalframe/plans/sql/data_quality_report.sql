WITH bounds(column_name, low, high) AS (
  VALUES ('price_date', 0, NULL), ('navpu_value', 0.5, 3), ('buy', 0, 1), ('buy_strength', 0, 6),
    ('price_change', -0.1, 0.1), ('ma_7', 0.5, 3), ('ma_30', 0.5, 3), ('rsi', 0, 100),
    ('future_return_7d', -0.2, 0.2), ('future_return_30d', -0.4, 0.4)
), numbers AS (
  SELECT * EXCLUDE (original_label, buy_reason) REPLACE (price_date - DATE '2019-01-01' AS price_date)
  FROM {{buy_signals}}
)
SELECT fund_id, column_name, count(*) AS n_rows, count(*) - count(value) AS n_missing,
  count(*) FILTER (value < low - 1e-9) AS n_below, count(*) FILTER (value > high + 1e-9) AS n_above
FROM (FROM numbers UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (fund_id)))))
JOIN bounds USING (column_name)
GROUP BY fund_id, column_name
