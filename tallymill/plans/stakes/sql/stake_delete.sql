SELECT stake_id, ship_id, round_no, total_earning
FROM stakes
WHERE total_earning IS DISTINCT FROM 0
  AND NOT EXISTS (FROM token_registry WHERE contract = 'ship' AND status = 'retired' AND token_id = ship_id)
