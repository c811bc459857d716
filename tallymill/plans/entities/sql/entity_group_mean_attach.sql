SELECT row_id, ind, m11,
       if(ind IS NULL, NULL, count(m11) OVER (PARTITION BY ind)) AS group_count,
       if(ind IS NULL, NULL, avg(m11) OVER (PARTITION BY ind)) AS group_mean
FROM (SELECT row_id, ind, nullif(m11, 'nan') AS m11 FROM entity_years)
