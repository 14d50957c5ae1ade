SELECT *,
  row_number() OVER (PARTITION BY fund_id ORDER BY price_date) - 1 AS row_index,
  (row_number() OVER (PARTITION BY fund_id, date_trunc('month', price_date) ORDER BY price_date) - 1)::INT
    AS month_position
FROM {{current_prices}}
JOIN (SELECT fund_id, price_date, count(DISTINCT row_id) AS n_fetches FROM nav_prices GROUP BY ALL)
  USING (fund_id, price_date)
