WITH changes AS (
    SELECT contract, token_id, report_id, owner_of
    FROM token_reports
    QUALIFY row_number() OVER (PARTITION BY contract, token_id ORDER BY fetched_at DESC, report_id DESC) = 1
)
SELECT contract, token_id, if(report_id IS NULL, owner_address, owner_of) AS owner_address, ship_name, status,
       total_reward,
       CASE WHEN registry_id IS NULL THEN 'inserted' WHEN report_id IS NULL THEN 'kept' ELSE 'updated' END
           AS action
FROM token_registry FULL JOIN changes USING (contract, token_id)
