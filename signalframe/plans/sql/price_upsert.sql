SELECT merged.*,
  CASE
    WHEN stored.fund_id IS NULL THEN 'inserted'
    WHEN merged.navpu_value IS DISTINCT FROM stored.navpu_value THEN 'updated'
    WHEN merged.original_label IS DISTINCT FROM stored.original_label THEN 'updated'
    ELSE 'unchanged'
  END AS change_kind
FROM {{merged_prices}} AS merged LEFT JOIN {{current_prices}} AS stored USING (fund_id, price_date)
