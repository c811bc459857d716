WITH history AS (
    SELECT transfer_id, contract, token_id, row_number() OVER token AS position, block_number,
           lower(from_address) AS from_address, lower(to_address) AS to_address,
           lag(lower(to_address)) OVER token AS previous_holder, lag(block_number) OVER token AS previous_block
    FROM token_transfers
    WHERE token_id IS NOT NULL
    WINDOW token AS (PARTITION BY contract, token_id ORDER BY block_number, log_index, transaction_hash, transfer_id)
), expected AS (
    SELECT *, if(position = 1, '0x' || repeat('00', 20), previous_holder) AS sender FROM history
)
SELECT * EXCLUDE (sender),
       CASE WHEN from_address = sender THEN 'ok' WHEN from_address <> sender THEN 'broken' ELSE 'unknown' END AS link
FROM expected
