-- The id of the model that serves, if any.
SELECT model_id FROM model_registry WHERE model_stage = 'production' ORDER BY registered_at DESC, model_id DESC LIMIT 1
