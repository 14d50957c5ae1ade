WITH scored AS {{test_scores}},
serving AS {{production_model}},
rival AS (SELECT fund_id, price_date, predicted AS rival FROM scored SEMI JOIN serving USING (model_id))
SELECT model_id, model_id IN (FROM serving) AS is_production, count(buy) AS n_test,
  avg((predicted = buy)::INT) AS accuracy, 2 * sum(predicted * buy) / nullif(sum(predicted + buy), 0) AS f1_score,
  coalesce(accuracy >= 0.8, false) AS meets_threshold,
  CASE WHEN EXISTS (FROM serving) THEN count(*) FILTER (predicted <> rival) END AS n_disagree
FROM model_registry LEFT JOIN scored USING (model_id) LEFT JOIN rival USING (fund_id, price_date)
GROUP BY model_id
