WITH prices AS (
  SELECT fund_id, price_date, original_label, navpu_value
  FROM {{payload_points}}
  WHERE price_date BETWEEN DATE '2019-01-01' AND fetched_at::DATE
  QUALIFY row_number() OVER (
    PARTITION BY fund_id, price_date ORDER BY fetched_at DESC, payload_id DESC, point_index DESC
  ) = 1
)
SELECT * FROM {{signals_of_prices}}
