SELECT bank_id, date_trunc('month', price_date)::DATE AS month_start, count(DISTINCT fund_id) AS n_funds,
  count(*) AS n_rows, count(*) FILTER (buy = 1) AS n_buys, avg(buy) AS buy_share, avg(buy_strength) AS mean_strength
FROM {{buy_signals}} LEFT JOIN funds USING (fund_id)
GROUP BY bank_id, month_start
