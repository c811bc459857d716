WITH indexed AS (
    SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS i, count(*) OVER () AS n FROM entity_years
), filed AS (
    SELECT 'by_rows' AS layout, i * (n // 500000 + 1) // n AS file_no, i, row_id FROM indexed
    UNION ALL
    SELECT 'by_count', i * 200 // n, i, row_id FROM indexed
)
SELECT layout, file_no::INTEGER AS file_no, count(*) AS row_count, min(i) AS first_index, max(i) AS last_index,
       min(row_id) AS min_row_id, max(row_id) AS max_row_id
FROM filed
GROUP BY ALL
