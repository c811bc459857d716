WITH internal AS (
    SELECT 'ship' AS contract, '0x' || repeat(unnest(['b0', 'b1', 'b2', 'b3', 'b4']), 20) AS wallet
    UNION ALL
    SELECT 'hull', '0x' || repeat(unnest(['b0', 'b5', 'b6', 'a2']), 20)
), latest AS (
    SELECT contract, token_id, block_number, log_index, transaction_hash, lower(from_address) AS from_address,
           lower(to_address) AS to_address
    FROM token_transfers
    WHERE token_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY contract, token_id ORDER BY block_number DESC, log_index DESC, transaction_hash DESC) = 1
), owners AS (
    SELECT t.*, if(receiver.wallet IS NOT NULL AND sender.wallet IS NULL
                   AND from_address <> '0x' || repeat('00', 20), from_address, to_address) AS owner_address
    FROM latest t
    LEFT JOIN internal receiver ON receiver.contract = t.contract AND receiver.wallet = to_address
    LEFT JOIN internal sender ON sender.contract = t.contract AND sender.wallet = from_address
)
SELECT contract, owner_address, count(*) AS balance, list(token_id ORDER BY token_id) AS token_ids
FROM owners
WHERE owner_address <> '0x' || repeat('00', 20)
GROUP BY ALL
