-- The unscaled train and test rows of the current prices.
WITH days AS {{buy_signals}}
SELECT * FROM {{split_of_days}}
