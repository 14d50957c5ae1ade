WITH cases AS (
  SELECT rule_name, unnest([7, 30]) AS horizon
  FROM unnest([
    'Golden Cross', 'RSI Recovery', 'Dip Recovery', 'Near Support', 'Strong Uptrend', 'DCA Signal',
    'Any Buy', 'All Days'
  ]) AS names(rule_name)
), covered AS (
  SELECT rule_name, horizon, buy, if(horizon = 7, future_return_7d, future_return_30d) AS outcome
  FROM cases LEFT JOIN {{buy_signals}}
    ON contains(buy_reason, rule_name) OR (rule_name = 'Any Buy' AND buy = 1) OR rule_name = 'All Days'
)
SELECT rule_name, horizon, count(buy) AS n_signals, count(outcome) AS n_returns, avg(outcome) AS mean_return,
  avg((outcome > 1e-9)::INT) AS hit_rate
FROM covered
GROUP BY rule_name, horizon
