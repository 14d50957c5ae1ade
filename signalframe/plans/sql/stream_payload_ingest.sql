SELECT fund_id, price_date, original_label, navpu_value, payload_id, fetched_at
FROM {{payload_points}}
WHERE price_date IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY fund_id, price_date ORDER BY fetched_at DESC, payload_id DESC, point_index DESC
) = 1
