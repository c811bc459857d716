WITH marked AS (
    SELECT *, (round_no BETWEEN 189 AND 191) IS TRUE AS is_reset,
           (round_no = 159 AND chain_id IS NULL) IS TRUE AS is_moved
    FROM stakes
), updated AS (
    SELECT stake_id, round_no AS old_round, if(is_moved, 160, round_no) AS new_round,
           if(is_moved, 0, chain_id) AS chain_id,
           if(is_reset, if(round_no = 191, 550, 0), total_earning)::DECIMAL(18, 4) AS earning,
           CASE WHEN round_no >= 190 AND earning = 0 THEN 3
                WHEN is_moved THEN 2 WHEN is_reset THEN 1 ELSE 0 END AS batch
    FROM marked
), parts AS (
    SELECT part_no, max(batch)::BIGINT AS last_batch
    FROM (SELECT unnest([floor(old_round / 10), floor(new_round / 10)])::BIGINT AS part_no, batch FROM updated)
    GROUP BY part_no
)
SELECT stake_id, new_round AS round_no, chain_id, earning AS total_earning, part_no, last_batch
FROM updated JOIN parts ON part_no IS NOT DISTINCT FROM floor(new_round / 10)
WHERE batch < 3
