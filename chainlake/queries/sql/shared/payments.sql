-- include: facts
payments AS MATERIALIZED (
    SELECT DISTINCT d.account AS src, c.account AS dst, c.block_time
    FROM moves d JOIN moves c USING (tx_id, token, amount)
    WHERE NOT d.is_credit AND c.is_credit AND d.account != c.account
),
edges AS MATERIALIZED (SELECT DISTINCT src, dst FROM payments),
