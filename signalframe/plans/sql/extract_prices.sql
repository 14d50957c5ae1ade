SELECT payload_id, point_index, fund_id, coalesce(price_date::VARCHAR, original_label) AS date_text, original_label,
  navpu_value
FROM {{payload_points}}
