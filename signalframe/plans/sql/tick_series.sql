-- The distinct ticks, in the shape that the series formulas take.
SELECT *, fund_id AS series_id, (quoted_at, tick_id) AS sort_key, quoted_at AS moment, price AS p
FROM (SELECT DISTINCT tick_id, fund_id, quoted_at, CASE WHEN isfinite(price) THEN price END AS price FROM price_ticks)
