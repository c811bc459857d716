WITH blocks AS (
    SELECT block_time, max(block_number) AS block_number FROM chain_logs WHERE block_time IS NOT NULL GROUP BY 1
)
SELECT report_id, fetched_at, block_number, block_time
FROM token_reports ASOF LEFT JOIN blocks ON fetched_at >= block_time
