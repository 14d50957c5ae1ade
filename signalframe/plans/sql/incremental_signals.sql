WITH prices AS {{merged_prices}}
SELECT * FROM {{signals_of_prices}}
