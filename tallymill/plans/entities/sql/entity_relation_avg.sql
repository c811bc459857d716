WITH latest AS (
    SELECT id1, nullif(s21, 'nan') AS s21, nullif(s22, 'nan') AS s22, nullif(f11, 'nan') AS f11
    FROM entity_years
    QUALIFY row_number() OVER (PARTITION BY id1 ORDER BY row_id DESC) = 1
), items AS (
    SELECT row_id, unnest(string_split(id2, '&&&')) AS item FROM entity_years
), means AS (
    SELECT row_id, avg(s21)::FLOAT AS s21_avg, avg(s22)::FLOAT AS s22_avg, avg(f11)::FLOAT AS f11_avg
    FROM items JOIN latest ON item = id1
    WHERE length(item) = 32
    GROUP BY row_id
)
SELECT row_id, id1, s21_avg, s22_avg, f11_avg FROM entity_years LEFT JOIN means USING (row_id)
