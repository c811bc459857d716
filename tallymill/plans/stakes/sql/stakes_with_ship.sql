WITH ships AS (
    SELECT token_id AS ship_id, ship_name, owner_address
    FROM token_registry
    WHERE contract = 'ship'
    QUALIFY row_number() OVER (PARTITION BY token_id ORDER BY registry_id DESC) = 1
), embedded AS (
    SELECT ship_id, {token_id: ship_id, ship_name: ship_name, owner_address: owner_address} AS ship FROM ships
)
SELECT stake_id, round_no, total_earning, ship FROM stakes LEFT JOIN embedded USING (ship_id)
