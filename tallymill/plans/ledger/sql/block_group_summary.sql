WITH per_block AS (
    SELECT block_number, count(DISTINCT transaction_hash) AS hashes,
           count(DISTINCT (transaction_hash, log_index)) AS n, min(block_number) OVER () AS origin
    FROM chain_logs
    GROUP BY block_number
)
SELECT origin + (block_number - origin) // 10 * 10 AS first_block, count(*) AS blocks,
       sum(hashes)::BIGINT AS transactions, sum(n)::BIGINT AS logs,
       first(block_number ORDER BY n DESC, block_number) AS busiest_block
FROM per_block
GROUP BY 1
