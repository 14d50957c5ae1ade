WITH days AS {{buy_signals}}
SELECT * FROM {{features_of_days}}
