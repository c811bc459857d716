WITH logs AS (
    SELECT DISTINCT transaction_hash, log_index, lower(address) AS address, block_number FROM chain_logs
), starts AS (
    SELECT address, min(block_number) AS first_block, max(max(block_number)) OVER () AS head
    FROM logs
    GROUP BY address
), ranges AS (
    SELECT address, from_block, least(from_block + 1999, head) AS to_block
    FROM (SELECT address, head, unnest(generate_series(first_block, head, 2000)) AS from_block FROM starts)
)
SELECT ranges.address, from_block, to_block, count(block_number) AS log_count
FROM ranges LEFT JOIN logs ON logs.address = ranges.address AND block_number BETWEEN from_block AND to_block
GROUP BY ALL
