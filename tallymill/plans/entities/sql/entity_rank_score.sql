WITH clean AS (
    SELECT row_id, t1, nullif(f11, 'nan') AS f11, nullif(d11, 'nan') AS d11, nullif(r11, 'nan') AS r11
    FROM entity_years
), shares AS (
    SELECT *,
           rank() OVER (PARTITION BY t1 ORDER BY f11 NULLS LAST) / count(f11) OVER year AS f11_share,
           rank() OVER (PARTITION BY t1 ORDER BY d11 DESC NULLS LAST) / count(d11) OVER year AS d11_share,
           rank() OVER (PARTITION BY t1 ORDER BY r11 NULLS LAST) / count(r11) OVER year AS r11_share
    FROM clean
    WINDOW year AS (PARTITION BY t1)
)
SELECT row_id, t1,
       if(f11 IS NULL, NULL, 100 * ceil(f11_share * 10))::INTEGER AS f11_score,
       if(d11 IS NULL, NULL, 100 * ceil(d11_share * 10))::INTEGER AS d11_score,
       if(r11 IS NULL, NULL, ceil(r11_share * 100))::INTEGER AS r11_score
FROM shares
