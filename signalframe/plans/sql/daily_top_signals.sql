SELECT price_date,
  row_number() OVER (PARTITION BY price_date ORDER BY buy_strength DESC, round(rsi, 8) NULLS LAST, fund_id)::INT
    AS place,
  fund_id, buy_strength, rsi, buy_reason
FROM {{buy_signals}}
WHERE buy = 1
QUALIFY place <= 10
