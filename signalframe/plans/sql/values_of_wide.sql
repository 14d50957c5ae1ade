-- One row per row of the feature table wide and scaled column, nulls included.
SELECT fund_id, price_date, feature, value
FROM (
  SELECT fund_id, price_date, navpu_value, price_change, ma_7, ma_30, rsi, COLUMNS('_\d+d$') FROM wide
) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (fund_id, price_date))))
WHERE feature <> 'sr_position_3d'
