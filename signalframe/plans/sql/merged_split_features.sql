-- The unscaled train and test rows of the merged prices.
WITH days AS {{incremental_signals}}
SELECT * FROM {{split_of_days}}
