SELECT stake_id, round_no, coalesce(s.chain_id, 0) AS chain_id,
       CASE WHEN round_no = 191 THEN 550 WHEN round_no BETWEEN 159 AND 190 THEN round_no
            ELSE s.total_earning END::DECIMAL(18, 4) AS total_earning,
       s.chain_id IS NULL OR coalesce(round_no BETWEEN 159 AND 191, false) AS touched
FROM stakes s
