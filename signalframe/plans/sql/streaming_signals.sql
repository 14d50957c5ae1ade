WITH fetches AS (SELECT *, false AS is_update FROM nav_prices WHERE fetched_at::DATE - price_date BETWEEN 0 AND 5),
prices AS {{history_of_fetches}}
SELECT * EXCLUDE (future_return_7d, future_return_30d) FROM {{signals_of_prices}}
