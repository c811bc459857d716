SELECT (row_number() OVER (ORDER BY total_reward DESC, token_id DESC))::INTEGER AS place, token_id, ship_name,
       owner_address AS address, total_reward::DECIMAL(38, 4) * 10 AS new_total,
       sum(total_reward) OVER () AS all_rewards
FROM token_registry
WHERE contract = 'ship' AND status IN ('idle', 'staked', 'detecting') AND total_reward IS NOT NULL
QUALIFY place <= 100
