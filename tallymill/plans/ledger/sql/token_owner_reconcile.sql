WITH internal AS (
    SELECT 'ship' AS contract, '0x' || repeat(unnest(['b0', 'b1', 'b2', 'b3', 'b4']), 20) AS wallet
    UNION ALL
    SELECT 'hull', '0x' || repeat(unnest(['b0', 'b5', 'b6', 'a2']), 20)
), latest AS (
    SELECT contract, token_id, lower(owner_of) AS held_by, lower(last_sender) AS sent_by
    FROM token_reports
    QUALIFY row_number() OVER (PARTITION BY contract, token_id ORDER BY fetched_at DESC, report_id DESC) = 1
), remote AS (
    SELECT r.contract, token_id, true AS reported,
           if(holder.wallet IS NOT NULL AND sender.wallet IS NULL AND sent_by <> '0x' || repeat('00', 20),
              sent_by, held_by) AS remote_owner
    FROM latest r
    LEFT JOIN internal holder ON holder.contract = r.contract AND holder.wallet = held_by
    LEFT JOIN internal sender ON sender.contract = r.contract AND sender.wallet = sent_by
)
SELECT contract, token_id,
       CASE WHEN reported IS NULL THEN 'only_registry' WHEN registry_id IS NULL THEN 'only_remote'
            ELSE 'differs' END AS finding,
       lower(owner_address) AS registry_owner, remote_owner
FROM token_registry FULL JOIN remote USING (contract, token_id)
WHERE finding <> 'differs' OR registry_owner IS DISTINCT FROM remote_owner
