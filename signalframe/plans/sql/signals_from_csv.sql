WITH prices AS (
  SELECT fund_id, price_date, original_label, navpu_value
  FROM {{csv_scan}}
  WHERE status = 'ok' AND file_id IN (SELECT arg_max(file_id, (saved_at, file_id)) FROM price_files GROUP BY fund_id)
  QUALIFY row_number() OVER (
    PARTITION BY fund_id, price_date ORDER BY navpu_value DESC NULLS LAST, original_label NULLS LAST
  ) = 1
)
SELECT * FROM {{signals_of_prices}}
