SELECT payload_id, fund_id, status, count(point_index) AS n_points,
  count(point_index) FILTER (price_date IS NULL) AS n_bad_labels,
  count(point_index) FILTER (price_absent) AS n_absent_prices,
  count(point_index) FILTER (navpu_value IS NULL) AS n_null_prices
FROM {{payload_statuses}} LEFT JOIN {{payload_points}} USING (payload_id, fund_id)
GROUP BY payload_id, fund_id, status
