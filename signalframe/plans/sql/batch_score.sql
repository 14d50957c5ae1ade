WITH wide AS {{multi_horizon_features}}
SELECT * FROM {{scores_of_wide}} SEMI JOIN {{production_model}} USING (model_id)
