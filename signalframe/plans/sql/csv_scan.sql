WITH lines AS (
  SELECT file_id, fund_id, unnest(regexp_split_to_array(csv_text, '\r?\n')[2:]) AS line FROM price_files
), cut AS (
  SELECT *,
    [
      nullif(if(cell LIKE ',"%', replace(regexp_extract(cell, '^,"((?:[^"]|"")*)', 1), '""', '"'), cell[2:]), '')
      FOR cell IN regexp_extract_all(',' || line, ',(?:"(?:[^"]|"")*"?)?[^,]*')
    ] AS cells
  FROM lines
  WHERE line <> ''
), judged AS (
  SELECT *, try_cast(cells[1] AS DATE) AS dated, try_cast(cells[3] AS DOUBLE) AS price,
    CASE
      WHEN len(cells) <> 3 THEN 'bad_shape'
      WHEN (dated::VARCHAR = cells[1] AND len(cells[1]) = 10) IS NOT TRUE THEN 'bad_date'
      WHEN cells[3] <> 'N/A' AND isfinite(price) IS NOT TRUE THEN 'bad_price'
      ELSE 'ok'
    END AS status
  FROM cut
)
SELECT file_id, fund_id, status, if(status = 'ok', dated, NULL) AS price_date,
  if(status = 'ok', cells[2], NULL) AS original_label, if(status = 'ok', price, NULL) AS navpu_value
FROM judged
