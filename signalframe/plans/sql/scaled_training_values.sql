-- What training_dataset returns, with one row per scaled column.
WITH wide AS {{split_features}}
SELECT fund_id, price_date, original_label, buy, buy_strength, buy_reason, split,
  feature, (value - mean) / scale AS value
FROM {{values_of_wide}} JOIN {{scaler_fit}} USING (fund_id, feature) JOIN wide USING (fund_id, price_date)
