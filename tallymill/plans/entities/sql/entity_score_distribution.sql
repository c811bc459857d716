WITH shares AS (
    SELECT t1, id1, rank() OVER (PARTITION BY ind ORDER BY f11) / count(*) OVER (PARTITION BY ind) AS share
    FROM entity_years
    WHERE ind IS NOT NULL AND NOT isnan(f11)
)
SELECT t1, (100 * ceil(share * 10))::INTEGER AS f11_score, count(*) AS row_count,
       count(DISTINCT id1) AS companies
FROM shares
GROUP BY ALL
