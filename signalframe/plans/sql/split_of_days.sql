-- The complete feature rows of the signal table days, numbered and split in time.
SELECT *,
  row_number() OVER w - 1 AS row_index,
  if(row_number() OVER w <= 4 * count(*) OVER (PARTITION BY fund_id) // 5, 'train', 'test') AS split
FROM {{features_of_days}}
WHERE ma_30 + pct_change_30d + future_return_7d + future_return_30d IS NOT NULL
WINDOW w AS (PARTITION BY fund_id ORDER BY price_date)
