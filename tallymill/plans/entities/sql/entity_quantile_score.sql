WITH ranks AS (
    SELECT 'f11' AS measure, row_id, row_number() OVER (PARTITION BY t1 ORDER BY f11, row_id) AS place
    FROM entity_years WHERE NOT isnan(f11)
    UNION ALL
    SELECT 'd11', row_id, row_number() OVER (PARTITION BY t1 ORDER BY d11 DESC, row_id)
    FROM entity_years WHERE NOT isnan(d11)
), sorted AS (
    SELECT measure, list(place ORDER BY place) AS places, count(*) - 1 AS span FROM ranks GROUP BY measure
), edges AS (
    -- Ten times each inner edge, which keeps the interpolation in whole numbers.
    SELECT measure,
           (10 - k * span % 10) * places[k * span // 10 + 1] + (k * span % 10) * places[k * span // 10 + 2]
               AS tenfold
    FROM (SELECT *, unnest(range(1, 10)) AS k FROM sorted)
), scores AS (
    SELECT measure, row_id, place, (100 + 100 * count(*) FILTER (10 * place > tenfold))::INTEGER AS score
    FROM ranks JOIN edges USING (measure)
    GROUP BY ALL
)
SELECT y.row_id, t1, f.place AS f11_rank, f.score AS f11_score, d.place AS d11_rank, d.score AS d11_score
FROM entity_years y
LEFT JOIN scores f ON f.row_id = y.row_id AND f.measure = 'f11'
LEFT JOIN scores d ON d.row_id = y.row_id AND d.measure = 'd11'
