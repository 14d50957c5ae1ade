SELECT date_trunc('month', price_date)::DATE AS month_start, rule_name, count(*) AS n_signals,
  count(DISTINCT fund_id) AS approx_funds
FROM (SELECT *, unnest(string_split(buy_reason, '; ')) AS rule_name FROM {{buy_signals}})
WHERE rule_name <> ''
GROUP BY month_start, rule_name
