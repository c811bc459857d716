WITH contracts AS (
    SELECT contract, '0x' || repeat(byte, 20) AS emitter, ['0x' || repeat(b, 20) FOR b IN bytes] AS internal
    FROM (VALUES ('ship', 'a1', ['b0', 'b1', 'b2', 'b3', 'b4']), ('hull', 'a2', ['b0', 'b5', 'b6', 'a2']))
         AS known(contract, byte, bytes)
), scanned AS (
    SELECT DISTINCT contract, transaction_hash, log_index, block_number,
           '0x' || right(topics[2], 40) AS from_address, '0x' || right(topics[3], 40) AS to_address,
           try_cast('0x' || right(topics[4], 16) AS BIGINT) AS token_id, true AS is_missed
    FROM chain_logs JOIN contracts ON lower(address) = emitter
    WHERE block_number <= 4250000 AND len(topics) = 4
      AND lower(topics[1]) = '0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef'
      AND len([topic FOR topic IN topics IF regexp_full_match(topic, '(?i)0x[0-9a-f]{64}')]) = 4
      AND regexp_matches(topics[4], '^0[xX]0{48}[0-7]') AND regexp_full_match(log_data, '(?i)0x([0-9a-f]{2})*')
), moves AS (
    SELECT contract, token_id, is_missed,
           row_number() OVER (ORDER BY block_number, log_index, transaction_hash, transfer_id) AS step,
           if(lower(to_address) IN internal AND lower(from_address) NOT IN internal
              AND lower(from_address) <> '0x' || repeat('00', 20), lower(from_address), lower(to_address)) AS owner
    FROM (
        SELECT *, false AS is_missed FROM token_transfers
        UNION ALL BY NAME
        FROM scanned ANTI JOIN token_transfers USING (contract, transaction_hash, log_index)
    ) LEFT JOIN contracts USING (contract)
    WHERE token_id IS NOT NULL
), states AS (
    FROM moves
    UNION ALL
    SELECT contract, token_id, false, 0, lower(arg_max_null(owner_address, registry_id))
    FROM token_registry GROUP BY contract, token_id
)
SELECT contract, token_id, arg_max_null(owner, step) AS owner_address,
       arg_max_null(owner, step) FILTER (NOT is_missed) AS previous_owner, bool_and(is_missed) AS is_new,
       count(*) FILTER (is_missed) AS recovered
FROM states
GROUP BY contract, token_id
