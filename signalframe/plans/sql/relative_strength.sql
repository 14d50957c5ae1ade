SELECT fund_id, price_date, avg_gain, avg_loss, rsi,
  CASE WHEN rsi < 30 - 1e-9 THEN 'oversold' WHEN rsi > 70 + 1e-9 THEN 'overbought' WHEN rsi >= 0 THEN 'neutral' END
    AS rsi_zone
FROM {{daily_indicators}}
