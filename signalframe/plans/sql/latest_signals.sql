WITH tracked AS (
  SELECT *, max(price_date) FILTER (buy = 1) OVER (PARTITION BY fund_id) AS last_buy_date FROM {{buy_signals}}
)
SELECT fund_id, bank_id, fund_name, price_date, navpu_value, rsi, buy, buy_strength, buy_reason, last_buy_date,
  count(*) FILTER (price_date > last_buy_date) OVER (PARTITION BY fund_id) AS rows_since_buy
FROM tracked LEFT JOIN funds USING (fund_id)
QUALIFY price_date = max(price_date) OVER (PARTITION BY fund_id)
