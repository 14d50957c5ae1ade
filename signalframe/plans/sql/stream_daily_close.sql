SELECT fund_id, quoted_at::DATE AS price_date, arg_max(price, (quoted_at, tick_id)) AS navpu_value,
  max(quoted_at) AS closed_at, count(DISTINCT tick_id) AS n_ticks
FROM price_ticks
WHERE isfinite(price)
GROUP BY fund_id, price_date
