WITH starts AS (
    -- The bounds are the first and last second of the years 1 to 9999 at UTC+08:00.
    SELECT stake_id, if(start_time BETWEEN -62135625600 AND 253402271999, start_time, NULL) AS start,
           make_timestamp((start + 28800) * 1000000) AS clock
    FROM stakes
)
SELECT stake_id, make_timestamptz(start * 1000000) AS start_at,
       strftime(clock, '%Y-%m-%d %H:%M:%S') AS local_text, local_text || ' +08:00' AS zoned_text,
       clock::DATE AS local_date, start AS parsed_epoch
FROM starts
