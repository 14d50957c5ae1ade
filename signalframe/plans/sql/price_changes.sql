SELECT fund_id, price_date, navpu_value, previous_price, price_diff, price_change, price_change_7d, price_change_30d
FROM {{daily_indicators}}
