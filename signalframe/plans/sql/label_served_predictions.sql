SELECT prediction_id, model_id, served.fund_id, price_date, buy,
  CASE WHEN isfinite(score) AND score BETWEEN 0 AND 1 THEN (score >= 0.5)::INT END AS predicted,
  predicted = buy AS agrees
FROM (SELECT DISTINCT * FROM prediction_log) served
ASOF LEFT JOIN {{buy_signals}} advice ON served.fund_id = advice.fund_id AND served.served_at::DATE >= advice.price_date
