WITH latest AS (
    SELECT id1 AS item, t1, f14
    FROM entity_years
    QUALIFY row_number() OVER (PARTITION BY id1, t1 ORDER BY row_id DESC) = 1
), items AS (
    SELECT row_id, t1, unnest(string_split(id2, '&&&')) AS item FROM entity_years
), figures AS (
    SELECT row_id, count(*) AS n, sum(f14::DOUBLE)::FLOAT AS f14_sum, max(f14) AS f14_max, min(f14) AS f14_min
    FROM items JOIN latest USING (item, t1)
    WHERE length(item) = 32 AND NOT isnan(f14)
    GROUP BY row_id
)
SELECT row_id, t1, coalesce(n, 0) AS found, f14_sum, f14_max, f14_min
FROM entity_years LEFT JOIN figures USING (row_id)
