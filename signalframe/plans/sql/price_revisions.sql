WITH fetched AS (
  SELECT DISTINCT row_id, fund_id, price_date, fetched_at, if(isfinite(navpu_value), navpu_value, NULL) AS new_price
  FROM nav_prices
  WHERE price_date IS NOT NULL
)
SELECT row_id, fund_id, price_date, fetched_at, lag(new_price) OVER w AS old_price, new_price,
  new_price / nullif(old_price, 0) - 1 AS relative_change
FROM fetched
WINDOW w AS (PARTITION BY fund_id, price_date ORDER BY fetched_at, row_id)
QUALIFY row_number() OVER w > 1 AND old_price IS DISTINCT FROM new_price
