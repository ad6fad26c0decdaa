-- Wallets whose holder rows name two or more retailers, NULL counting as one.
SELECT ret_wallet_id,
       count(DISTINCT retailer_id) + CAST(bool_or(retailer_id IS NULL) AS INTEGER) AS retailers,
       list_sort(list(DISTINCT retailer_id) FILTER (WHERE retailer_id IS NOT NULL)) AS retailer_list,
       bool_or(retailer_id IS NULL) AS has_null, count(*) AS holder_rows,
       max(updated_at) AS last_updated_at
FROM wallet_holders GROUP BY ret_wallet_id
HAVING count(DISTINCT retailer_id) + CAST(bool_or(retailer_id IS NULL) AS INTEGER) >= 2
