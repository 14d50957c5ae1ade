SELECT fund_id, price_date, navpu_value, ma_7, ma_30, ma_90, low_30, high_30 FROM {{daily_indicators}}
