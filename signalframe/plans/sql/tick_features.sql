WITH series AS {{tick_series}}
SELECT tick_id, fund_id, quoted_at, price, COLUMNS('_30d$') FROM {{features_of_series}}
