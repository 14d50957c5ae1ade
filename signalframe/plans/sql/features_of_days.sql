-- The rows of days(fund_id, price_date, navpu_value, ...) with all fifty features.
WITH series AS (
  SELECT *, fund_id AS series_id, price_date AS sort_key, price_date AS moment, navpu_value AS p FROM days
)
SELECT * FROM {{features_of_series}}
