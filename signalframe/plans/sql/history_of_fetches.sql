-- The last fetch of every fund and day.
SELECT fund_id, price_date, original_label, if(isfinite(navpu_value), navpu_value, NULL) AS navpu_value, fetched_at
FROM fetches
WHERE price_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY fund_id, price_date ORDER BY fetched_at DESC, is_update DESC, row_id DESC) = 1
