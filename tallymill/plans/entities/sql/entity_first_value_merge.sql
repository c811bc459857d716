WITH firsts AS (
    SELECT id1, row_id AS first_row, t1 AS first_t1, nullif(m11, 'nan') AS first_m11
    FROM entity_years
    QUALIFY row_number() OVER (PARTITION BY id1 ORDER BY row_id) = 1
)
SELECT row_id, id1, t1, first_t1, first_m11, coalesce(row_id = first_row, false) AS is_first
FROM entity_years LEFT JOIN firsts USING (id1)
