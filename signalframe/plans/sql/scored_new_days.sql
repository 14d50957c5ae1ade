-- The features of the days that the updates add, with the production model's prediction.
WITH days AS {{incremental_signals}},
wide AS (SELECT * FROM {{features_of_days}} SEMI JOIN {{new_days}} USING (fund_id, price_date))
SELECT * FROM wide JOIN {{scores_of_wide}} USING (fund_id, price_date) SEMI JOIN {{production_model}} USING (model_id)
