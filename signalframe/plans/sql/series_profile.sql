SELECT fund_id, n_raw, n_undated, count(price_date) AS n_days,
  count(price_date) - count(navpu_value) AS n_missing_prices,
  min(price_date) AS first_date, max(price_date) AS last_date
FROM (SELECT fund_id, count(*) AS n_raw, count(*) - count(price_date) AS n_undated FROM nav_prices GROUP BY fund_id)
LEFT JOIN {{current_prices}} USING (fund_id)
GROUP BY fund_id, n_raw, n_undated
