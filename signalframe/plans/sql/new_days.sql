-- The merged days that come after their fund's last stored one.
SELECT * EXCLUDE (last_date)
FROM {{merged_prices}}
LEFT JOIN (SELECT fund_id, max(price_date) AS last_date FROM nav_prices GROUP BY fund_id) USING (fund_id)
WHERE last_date IS NULL OR price_date > last_date
