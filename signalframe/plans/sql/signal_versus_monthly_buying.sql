WITH offers AS (
  SELECT *, if(strategy = 'signal', buy = 1, contains(buy_reason, 'DCA Signal')) AS bought
  FROM (SELECT *, unnest(['signal', 'monthly']) AS strategy FROM {{buy_signals}} WHERE navpu_value > 0)
)
SELECT fund_id, strategy, count(*) FILTER (bought) AS n_purchases,
  coalesce(sum(1 / navpu_value) FILTER (bought), 0) AS units, units * arg_max(navpu_value, price_date) AS final_value,
  final_value / nullif(n_purchases, 0) - 1 AS total_return
FROM offers
GROUP BY fund_id, strategy
