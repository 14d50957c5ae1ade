-- What scaler_reuse returns, with one row per model input.
WITH days AS {{incremental_signals}},
wide AS (SELECT * FROM {{features_of_days}} SEMI JOIN {{new_days}} USING (fund_id, price_date))
SELECT fund_id, price_date, feature, (value - mean) / scale AS value
FROM {{values_of_wide}} JOIN {{scaler_fit}} USING (fund_id, feature)
WHERE feature NOT LIKE 'future%'
