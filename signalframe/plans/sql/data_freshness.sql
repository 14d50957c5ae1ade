WITH dates AS (SELECT DISTINCT fund_id, price_date FROM nav_prices),
calendar AS (SELECT DISTINCT price_date AS trading_day FROM dates),
spans AS (
  SELECT fund_id, min(price_date) AS first_date, max(price_date) AS last_date, count(price_date) AS n_days,
    max(gap)::INT AS longest_gap_days
  FROM (SELECT *, price_date - lag(price_date) OVER (PARTITION BY fund_id ORDER BY price_date) AS gap FROM dates)
  GROUP BY fund_id
)
SELECT fund_id, funds.fund_id IS NOT NULL AS listed, last_date,
  if(n_days > 0, (SELECT count(*) FROM calendar WHERE trading_day > last_date), NULL)::INT AS days_behind,
  ((SELECT count(*) FROM calendar WHERE trading_day BETWEEN first_date AND last_date) - nullif(n_days, 0))::INT
    AS n_missed_days,
  longest_gap_days
FROM spans FULL JOIN funds USING (fund_id)
