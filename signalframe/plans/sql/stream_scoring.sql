WITH prices AS (SELECT * FROM {{current_prices}} UNION ALL SELECT * FROM {{new_days}}),
days AS {{signals_of_prices}},
wide AS (SELECT * FROM {{features_of_days}} SEMI JOIN {{new_days}} USING (fund_id, price_date))
SELECT * FROM {{scores_of_wide}} SEMI JOIN {{production_model}} USING (model_id)
