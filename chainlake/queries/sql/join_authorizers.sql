SELECT DISTINCT tx_id, coalesce(list_aggregate(authorizers, 'string_agg', ','), '') AS authorizers
FROM chain_transactions
