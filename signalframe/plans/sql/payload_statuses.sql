-- The distinct payloads with their status.
SELECT *,
  CASE
    WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
    WHEN body IS NULL OR NOT json_valid(body) THEN 'bad_json'
    WHEN json_type(body, '$.data_point') = 'ARRAY' THEN 'ok'
    ELSE 'no_data_point'
  END AS status
FROM (SELECT DISTINCT * FROM price_payloads)
