SELECT 'except' AS form, *
FROM (SELECT contract, token_id FROM token_transfers EXCEPT SELECT contract, token_id FROM token_registry)
UNION
SELECT 'no_match', contract, token_id FROM token_registry ANTI JOIN token_transfers USING (contract, token_id)
UNION
SELECT 'not_in', contract, token_id
FROM token_registry r
WHERE token_id NOT IN (SELECT t.token_id FROM token_transfers t WHERE t.contract = r.contract)
