WITH by_key AS (
    SELECT contract, token_id, max(registry_id) AS key_id FROM token_registry GROUP BY ALL
), by_fields AS (
    SELECT contract, lower(owner_address) AS holder, max(registry_id) AS field_id FROM token_registry GROUP BY ALL
), created AS (
    SELECT contract, token_id, min(transfer_id) AS creator,
           (SELECT coalesce(max(registry_id), 0) FROM token_registry)
               + row_number() OVER (ORDER BY min(transfer_id)) AS new_id
    FROM token_transfers ANTI JOIN token_registry USING (contract, token_id)
    WHERE token_id IS NOT NULL
    GROUP BY contract, token_id
), requests AS (
    SELECT transfer_id, contract, token_id, if(token_id IS NULL, lower(to_address), NULL) AS holder
    FROM token_transfers
)
SELECT transfer_id,
       CASE WHEN key_id IS NOT NULL THEN 'by_key' WHEN creator = transfer_id THEN 'created'
            WHEN creator IS NOT NULL THEN 'reused' WHEN field_id IS NOT NULL THEN 'by_fields'
            ELSE 'rejected' END AS outcome,
       coalesce(key_id, new_id, field_id) AS registry_id
FROM requests
LEFT JOIN by_key USING (contract, token_id)
LEFT JOIN created USING (contract, token_id)
LEFT JOIN by_fields USING (contract, holder)
