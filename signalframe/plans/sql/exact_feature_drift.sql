-- The statistic that approx_feature_drift estimates.
WITH samples AS (SELECT feature AS subject, price_date >= DATE '2021-10-01' AS is_current, value FROM {{model_inputs}})
SELECT subject AS feature, n_baseline, n_current, ks_statistic FROM {{drift_of_samples}}
