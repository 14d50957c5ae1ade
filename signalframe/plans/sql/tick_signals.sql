WITH series AS {{tick_series}}
SELECT tick_id, fund_id, quoted_at, price,
  buy, buy_strength, price_change, ma_7, ma_30, rsi, buy_reason, future_return_7d, future_return_30d
FROM {{signals_of_series}}
