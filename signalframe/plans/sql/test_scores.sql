-- Every registered model's prediction for every test row, beside the label.
WITH wide AS (SELECT * FROM {{split_features}} WHERE split = 'test')
SELECT scores.*, buy FROM {{scores_of_wide}} scores JOIN wide USING (fund_id, price_date)
