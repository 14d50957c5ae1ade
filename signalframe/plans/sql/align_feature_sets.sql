WITH days AS (SELECT * FROM {{merged_prices}} WHERE price_date >= DATE '2019-01-01')
SELECT fund_id, price_date, s.fund_id IS NOT NULL AS in_short, l.fund_id IS NOT NULL AS in_long,
  s.* EXCLUDE (fund_id, price_date, navpu_value), l.* EXCLUDE (fund_id, price_date)
FROM {{technical_features}} s
FULL JOIN (SELECT fund_id, price_date, COLUMNS('_30d$') FROM {{features_of_days}}) l USING (fund_id, price_date)
