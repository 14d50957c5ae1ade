-- Every registered model's prediction for every row of the feature table wide.
-- The intercept joins in as one more term, by way of a feature that every row has.
WITH terms AS (
  SELECT model_id, unnest(terms, recursive := true) FROM model_registry
  UNION ALL BY NAME
  SELECT model_id, 'rsi' AS feature, intercept FROM model_registry
), summands AS (
  SELECT fund_id, price_date, model_id,
    coalesce(
      intercept,
      CASE WHEN isfinite(center) AND isfinite(spread) AND isfinite(weight)
        THEN weight * (value - center) / nullif(spread, 0) END
    ) AS summand
  FROM {{values_of_wide}} JOIN terms USING (feature)
  WHERE feature NOT LIKE 'future%'
)
SELECT fund_id, price_date, model_id, 1 / (1 + exp(least(-sum(summand), 700))) AS probability,
  (probability >= 0.5)::INT AS predicted
FROM summands
GROUP BY fund_id, price_date, model_id
