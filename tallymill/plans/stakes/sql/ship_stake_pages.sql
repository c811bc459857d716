WITH paged AS (
    SELECT *, (row_number() OVER (PARTITION BY ship_id ORDER BY stake_id) + 99) // 100 AS page,
           count(*) OVER (PARTITION BY ship_id) AS total
    FROM stakes
), pages AS (
    SELECT ship_id AS token_id, page, total,
           list({stake_id: stake_id, round_no: round_no, total_earning: total_earning} ORDER BY stake_id) AS items
    FROM paged
    GROUP BY ship_id, page, total
)
SELECT token_id, {ship_name: ship_name, owner_address: owner_address} AS attr, coalesce(page, 1) AS page,
       100 AS size, coalesce(total, 0) AS total, coalesce(items, []) AS data
FROM token_registry LEFT JOIN pages USING (token_id)
WHERE contract = 'ship'
