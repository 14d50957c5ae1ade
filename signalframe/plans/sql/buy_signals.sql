WITH prices AS {{current_prices}}
SELECT * FROM {{signals_of_prices}}
