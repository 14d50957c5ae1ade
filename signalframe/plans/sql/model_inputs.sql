-- One row per fund, day and model input, unscaled.
WITH wide AS {{multi_horizon_features}}
SELECT * FROM {{values_of_wide}} WHERE feature NOT LIKE 'future%'
