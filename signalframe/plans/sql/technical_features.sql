WITH days AS {{current_prices}}
SELECT fund_id, price_date, navpu_value, COLUMNS('_7d$') FROM {{features_of_days}}
