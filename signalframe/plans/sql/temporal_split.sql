SELECT fund_id, price_date, row_index, split, buy FROM {{split_features}}
