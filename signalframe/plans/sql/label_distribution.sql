SELECT fund_id, split, buy, count(*) AS n_rows,
  count(*) / sum(count(*)) OVER (PARTITION BY fund_id, split) AS label_share
FROM {{temporal_split}}
GROUP BY fund_id, split, buy
