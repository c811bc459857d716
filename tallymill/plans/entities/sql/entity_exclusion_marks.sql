WITH heads AS (
    SELECT id1, split_part(exit_date, '-', 1) AS head FROM entity_exits
), exits AS (
    SELECT id1, min(greatest(if(regexp_full_match(head, '[0-9]{1,9}'), head, '0')::INTEGER, 1900)) AS exit_year
    FROM heads
    GROUP BY id1
), dated AS (
    SELECT row_id, source_file, id1, (max(t1) OVER (PARTITION BY source_file))::INTEGER AS file_year,
           count(*) OVER (PARTITION BY source_file, id1) AS copies
    FROM entity_years
)
SELECT row_id, source_file, id1, file_year, exit_year, coalesce(exit_year >= file_year, true) AS kept,
       kept AND copies = 1 AS kept_if_sole
FROM dated LEFT JOIN exits USING (id1)
