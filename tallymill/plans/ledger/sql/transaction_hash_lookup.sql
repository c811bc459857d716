SELECT block_number, transaction_hash, min(transaction_index) AS transaction_index, count(*) AS log_count,
       list({log_index: log_index, address: lower(address), topics: topics, log_data: log_data}
            ORDER BY log_index) AS logs
FROM (SELECT DISTINCT * FROM chain_logs) SEMI JOIN token_transfers USING (transaction_hash)
GROUP BY block_number, transaction_hash
