SELECT *, NULL::VARCHAR AS note
FROM (SELECT 'registry' AS origin, contract, token_id, owner_address AS owner, status FROM token_registry
      UNION ALL BY NAME
      SELECT 'report' AS origin, contract, token_id, owner_of AS owner, fetched_at FROM token_reports
      UNION ALL BY NAME
      SELECT 'manual' AS origin, 111 AS token_id, 'fff' AS owner)
