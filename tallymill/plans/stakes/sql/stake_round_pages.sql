WITH ships AS (
    SELECT token_id AS ship_id, ship_name, owner_address
    FROM token_registry
    WHERE contract = 'ship'
    QUALIFY row_number() OVER (PARTITION BY token_id ORDER BY registry_id DESC) = 1
), placed AS (
    -- The bounds are the first and last second of the years 1 to 9999 at UTC+08:00.
    SELECT *, row_number() OVER (PARTITION BY round_no ORDER BY stake_id) - 1 AS place,
           count(*) OVER (PARTITION BY round_no) AS total,
           if(start_time BETWEEN -62135625600 AND 253402271999, start_time, NULL) + 28800 AS local_start,
           if(end_time BETWEEN -62135625600 AND 253402271999, end_time, NULL) + 28800 AS local_end
    FROM stakes
    WHERE round_no >= 20
)
SELECT stake_id, round_no, place // 10 + 1 AS page, (place % 10 + 1)::INTEGER AS position, total,
       ship_name AS ship, strftime(make_timestamp(local_start * 1000000), '%Y-%m-%d %H:%M:%S') AS start_text,
       strftime(make_timestamp(local_end * 1000000), '%Y-%m-%d %H:%M:%S') AS end_text
FROM placed LEFT JOIN ships USING (ship_id)
