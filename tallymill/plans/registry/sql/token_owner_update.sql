WITH latest AS (
    SELECT contract, token_id, transfer_id, to_address
    FROM token_transfers
    QUALIFY row_number() OVER (
        PARTITION BY contract, token_id ORDER BY block_number DESC, log_index DESC, transaction_hash DESC) = 1
)
SELECT registry_id, transfer_id IS NOT NULL AS matched,
       if(transfer_id IS NULL, owner_address, to_address) AS owner_joined, to_address AS owner_correlated
FROM token_registry LEFT JOIN latest USING (contract, token_id)
