WITH samples AS (
  SELECT feature AS subject, split = 'test' AS is_current, value
  FROM {{split_features}} UNPIVOT INCLUDE NULLS (value FOR feature IN (navpu_value, price_change, ma_7, ma_30, rsi))
  UNION ALL
  SELECT unnest(['navpu_value', 'price_change', 'ma_7', 'ma_30', 'rsi']), false, NULL
)
SELECT subject AS feature, * EXCLUDE (subject) FROM {{drift_of_samples}}
