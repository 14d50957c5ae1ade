WITH numbered AS (
  SELECT *,
    row_number() OVER (PARTITION BY fund_id ORDER BY sort_key) - 1 AS row_index,
    if(row_index < 4 * count(*) OVER (PARTITION BY fund_id) // 5, 'train', 'test') AS split
  FROM {{tick_series}}
  WHERE price IS NOT NULL
), scaler AS (
  SELECT fund_id, avg(price) AS mean, if(stddev_pop(price) < 1e-9, 1, stddev_pop(price)) AS scale
  FROM numbered
  WHERE split = 'train'
  GROUP BY fund_id
)
SELECT tick_id, fund_id, row_index, split, (price - mean) / scale AS scaled_price
FROM numbered LEFT JOIN scaler USING (fund_id)
