-- The history in nav_prices and price_updates together.
WITH fetches AS (
  SELECT *, false AS is_update FROM nav_prices
  UNION ALL BY NAME
  SELECT *, true AS is_update FROM price_updates
)
SELECT * FROM {{history_of_fetches}}
