WITH gaps AS (
    SELECT row_id, 1 AS place, 'id1' AS name FROM entity_years WHERE id1 IS NULL
    UNION ALL SELECT row_id, 2, 'ind' FROM entity_years WHERE ind IS NULL
    UNION ALL SELECT row_id, 3, 'f11' FROM entity_years WHERE f11 IS NULL OR isnan(f11)
    UNION ALL SELECT row_id, 4, 'd11' FROM entity_years WHERE d11 IS NULL OR isnan(d11)
    UNION ALL SELECT row_id, 5, 'm11' FROM entity_years WHERE m11 IS NULL OR isnan(m11)
    UNION ALL SELECT row_id, 6, 's21' FROM entity_years WHERE s21 IS NULL OR isnan(s21)
), missing AS (
    SELECT row_id, list(name ORDER BY place) AS missing_columns FROM gaps GROUP BY row_id
)
SELECT row_id, missing_columns, coalesce(ind, '') AS ind_filled, nullif(f11, 'nan') AS f11
FROM entity_years JOIN missing USING (row_id)
