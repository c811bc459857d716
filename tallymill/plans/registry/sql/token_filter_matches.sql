WITH tests AS (
    SELECT registry_id, contract, token_id,
           lower(owner_address) = '0x' || repeat('c1', 20) AS owner_equal,
           ship_name ILIKE 'amber%' AS name_prefix,
           ship_name ILIKE '%drift%' AS name_contains,
           regexp_matches(ship_name, '(?i)(heron|kite) [0-9]+$') AS name_pattern,
           total_reward BETWEEN 50 AND 100 AS reward_between,
           status NOT IN ('idle', 'retired') AS status_not_in,
           status IS DISTINCT FROM 'listed' AS not_listed,
           owner_address IS NULL OR total_reward = 0 AS unowned_or_unpaid,
           list_contains(books, 1) AND list_contains(books, 2) AS books_contain,
           list_contains(books, 5) OR list_contains(books, 29) AS books_overlap
    FROM token_registry
)
SELECT filter_name, registry_id, contract, token_id
FROM (UNPIVOT tests ON COLUMNS(* EXCLUDE (registry_id, contract, token_id)) INTO NAME filter_name VALUE passed)
WHERE passed
