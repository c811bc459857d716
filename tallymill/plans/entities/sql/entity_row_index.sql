SELECT *, row_index BETWEEN 5000 AND 5050 AS in_slice
FROM (SELECT row_id, source_file, row_number() OVER (ORDER BY source_file, row_id) - 1 AS row_index
      FROM entity_years)
