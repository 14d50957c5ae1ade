WITH samples AS (
  SELECT struct_pack(fund_id, feature) AS subject, price_date >= DATE '2021-10-01' AS is_current, value
  FROM {{buy_signals}} UNPIVOT INCLUDE NULLS (value FOR feature IN (navpu_value, price_change, ma_7, ma_30, rsi))
)
SELECT subject.fund_id, subject.feature, * EXCLUDE (subject) FROM {{drift_of_samples}}
