SELECT fund_id, price_date, golden_cross, rsi_oversold_recovery, dip_recovery, near_support, uptrend, dca,
  buy_strength, buy
FROM {{daily_indicators}}
