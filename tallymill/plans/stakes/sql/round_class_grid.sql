WITH grid AS (
    SELECT round_no,
           unnest((SELECT list(DISTINCT class_field) FROM stakes WHERE class_field IS NOT NULL)) AS class_field
    FROM (SELECT DISTINCT round_no FROM stakes WHERE round_no IS NOT NULL)
)
SELECT round_no, class_field, count(stake_id) AS stake_count, coalesce(sum(total_earning), 0) AS earning
FROM grid LEFT JOIN stakes USING (round_no, class_field)
GROUP BY ALL
