WITH ships AS (
    SELECT token_id AS ship_id, ship_name, owner_address
    FROM token_registry
    WHERE contract = 'ship'
    QUALIFY row_number() OVER (PARTITION BY token_id ORDER BY registry_id DESC) = 1
), links AS (
    SELECT lower(owner_address) AS owner_address, round_no, count(*) AS stake_count,
           list_sort(list(DISTINCT ship_id)) AS ship_ids, sum(total_earning) AS earning
    FROM stakes JOIN ships USING (ship_id)
    WHERE round_no IS NOT NULL AND owner_address IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, count(*) OVER (PARTITION BY owner_address) AS owner_round_count,
       count(*) OVER (PARTITION BY round_no) AS round_owner_count
FROM links
