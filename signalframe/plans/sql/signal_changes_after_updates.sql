SELECT fund_id, price_date, o.buy AS old_buy, n.buy AS new_buy, o.buy_reason AS old_reason, n.buy_reason AS new_reason,
  o.navpu_value IS DISTINCT FROM n.navpu_value AS own_price_changed
FROM {{buy_signals}} o JOIN {{incremental_signals}} n USING (fund_id, price_date)
WHERE o.buy <> n.buy OR o.buy_reason <> n.buy_reason
