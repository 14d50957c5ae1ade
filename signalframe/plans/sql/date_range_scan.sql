SELECT request_id, fund_id, price_date, original_label, navpu_value
FROM range_requests JOIN {{current_prices}} USING (fund_id)
WHERE price_date BETWEEN coalesce(start_date, DATE '2019-01-01') AND coalesce(end_date, requested_at::DATE)
