SELECT id1, count(*) AS row_count, count(m) AS m11_count, avg(m) AS m11_mean, coalesce(sum(m), 0) AS m11_sum,
       max(m) AS m11_max
FROM (SELECT id1, t1, nullif(m11, 'nan')::DOUBLE AS m FROM entity_years)
WHERE t1 BETWEEN 2020 AND 2022 AND id1 IS NOT NULL
GROUP BY id1
