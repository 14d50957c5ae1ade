SELECT fund_id, count(*) AS n_before, count(split) AS n_after, n_before - n_after AS n_removed,
  count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'test') AS n_test,
  n_train / nullif(n_after, 0) AS train_share, n_test / nullif(n_after, 0) AS test_share
FROM {{current_prices}} LEFT JOIN {{temporal_split}} USING (fund_id, price_date)
GROUP BY fund_id
