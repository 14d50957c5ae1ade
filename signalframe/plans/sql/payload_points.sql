-- The points of the accepted payloads.
WITH elements AS (
  SELECT payload_id, fund_id, fetched_at,
    generate_subscripts(points, 1)::INT - 1 AS point_index, unnest(points) AS point
  FROM (SELECT *, json_extract(if(status = 'ok', body, NULL), '$.data_point[*]') AS points FROM {{payload_statuses}})
), fields AS (
  SELECT *,
    coalesce(json_type(point) = 'OBJECT', false) AS is_object,
    is_object AND NOT json_exists(point, '$.y') AS price_absent,
    CASE WHEN is_object THEN if(json_exists(point, '$.label'), point ->> '$.label', '') END AS original_label,
    try_cast(point ->> '$.y' AS DOUBLE) AS y
  FROM elements
)
SELECT *,
  CASE WHEN price_absent THEN 0 WHEN isfinite(y) THEN y END AS navpu_value,
  CASE WHEN regexp_full_match(original_label, '[A-Za-z]{3} +\d\d?, +\d{4}') AND original_label NOT LIKE '%0000'
    THEN try_strptime(regexp_replace(original_label, ' +', ' ', 'g'), '%b %d, %Y')::DATE END AS price_date
FROM fields
