WITH counts AS (
    SELECT source_file, count(*) AS row_count, count(DISTINCT id1) AS distinct_ids,
           count(DISTINCT right(id1, 16)) AS distinct_16, count(DISTINCT right(id1, 24)) AS distinct_24,
           count(DISTINCT right(id1, 32)) AS distinct_32
    FROM entity_years
    GROUP BY source_file
)
SELECT *, distinct_ids = row_count AS id_is_unique,
       CASE row_count WHEN distinct_16 THEN 16 WHEN distinct_24 THEN 24 WHEN distinct_32 THEN 32 END
           AS shortest_suffix
FROM counts
