WITH nested AS (
    SELECT ship_id AS token_id,
           list({stake_id: stake_id, round_no: round_no, total_earning: total_earning} ORDER BY stake_id) AS items
    FROM stakes
    GROUP BY ship_id
)
SELECT token_id, {ship_name: ship_name, owner_address: owner_address} AS attr,
       coalesce(len(items), 0) AS stake_count, coalesce(items, []) AS stake_list
FROM token_registry LEFT JOIN nested USING (token_id)
WHERE contract = 'ship'
