WITH series AS (
  SELECT cutoff_date, fund_id, price_date, (cutoff_date, fund_id) AS series_id, price_date AS sort_key,
    price_date AS moment, if(isfinite(navpu_value), navpu_value, NULL) AS p, p AS known_price
  FROM (SELECT *, unnest(['2021-04-01', '2021-07-01', '2021-10-01', '2022-01-01'])::DATE AS cutoff_date FROM nav_prices)
  WHERE price_date IS NOT NULL AND fetched_at < cutoff_date
  QUALIFY row_number() OVER (PARTITION BY cutoff_date, fund_id, price_date ORDER BY fetched_at DESC, row_id DESC) = 1
)
SELECT cutoff_date, fund_id, price_date, known_price AS navpu_value, known.rsi, known.buy, known.buy_reason,
  today.buy AS final_buy, today.buy_reason AS final_reason
FROM {{signals_of_series}} known JOIN {{buy_signals}} today USING (fund_id, price_date)
QUALIFY price_date = max(price_date) OVER (PARTITION BY cutoff_date, fund_id)
