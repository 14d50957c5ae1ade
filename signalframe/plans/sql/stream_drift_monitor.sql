WITH baseline AS (
  SELECT fund_id, avg(navpu_value) AS mean, if(stddev_pop(navpu_value) < 1e-9, 1, stddev_pop(navpu_value)) AS scale
  FROM {{current_prices}}
  WHERE price_date < DATE '2021-10-01' AND navpu_value IS NOT NULL
  GROUP BY fund_id
), shifts AS (
  SELECT fund_id, quoted_at::DATE AS quote_date, (price - mean) / scale AS z
  FROM (SELECT DISTINCT * FROM price_ticks WHERE isfinite(price)) JOIN baseline USING (fund_id)
)
SELECT fund_id, quote_date, count(*) AS n_ticks, count(*) FILTER (abs(z) > 3) AS n_outside, avg(z) AS mean_shift,
  abs(mean_shift) > 3 AS drifted
FROM shifts
GROUP BY fund_id, quote_date
