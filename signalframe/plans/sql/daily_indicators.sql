-- Every indicator and rule flag of the current prices.
WITH series AS (
  SELECT *, fund_id AS series_id, price_date AS sort_key, price_date AS moment, navpu_value AS p FROM {{current_prices}}
)
SELECT * FROM {{signals_of_series}}
