SELECT year(price_date)::INT AS price_year, buy, buy_strength, count(*) AS n_rows, count(DISTINCT fund_id) AS n_funds,
  avg(future_return_30d) AS mean_return, median(future_return_30d) AS median_return
FROM {{buy_signals}}
WHERE future_return_30d IS NOT NULL
GROUP BY price_year, buy, buy_strength
