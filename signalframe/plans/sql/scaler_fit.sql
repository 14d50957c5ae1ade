WITH wide AS (SELECT * FROM {{split_features}} WHERE split = 'train')
SELECT fund_id, feature, count(value) AS n_values, avg(value) AS mean,
  if(stddev_pop(value) < 1e-9, 1, stddev_pop(value)) AS scale
FROM {{values_of_wide}}
GROUP BY fund_id, feature
