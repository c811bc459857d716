WITH ships AS (
    SELECT token_id AS ship_id, ship_name, owner_address
    FROM token_registry
    WHERE contract = 'ship'
    QUALIFY row_number() OVER (PARTITION BY token_id ORDER BY registry_id DESC) = 1
)
SELECT stake_id, round_no, chain_id, ship_id, total_earning
FROM stakes
WHERE round_no IN (SELECT round_no
                   FROM stakes JOIN ships USING (ship_id)
                   WHERE chain_id = 1 AND lower(owner_address) = '0x' || repeat('c1', 20))
