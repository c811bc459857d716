SELECT 'registry_key' AS rule_name, 'token_registry' AS table_name, contract || '|' || token_id AS key_text,
       count(*) AS row_count
FROM token_registry GROUP BY contract, token_id HAVING count(*) > 1
UNION ALL
SELECT 'transfer_key', 'token_transfers', contract || '|' || transaction_hash || '|' || log_index, count(*)
FROM token_transfers GROUP BY contract, transaction_hash, log_index HAVING count(*) > 1
UNION ALL
SELECT 'transfer_token', 'token_transfers', contract || '|' || token_id, count(*)
FROM token_transfers ANTI JOIN token_registry USING (contract, token_id)
WHERE token_id IS NOT NULL GROUP BY contract, token_id
UNION ALL
SELECT 'stake_ship', 'stakes', ship_id::VARCHAR, count(*)
FROM stakes ANTI JOIN token_registry ON ship_id = token_id AND contract = 'ship'
WHERE ship_id IS NOT NULL GROUP BY ship_id
UNION ALL
SELECT 'network_location', 'geo_networks', geoname_id::VARCHAR, count(*)
FROM geo_networks ANTI JOIN geo_locations USING (geoname_id)
WHERE geoname_id IS NOT NULL GROUP BY geoname_id
UNION ALL
SELECT 'network_registered', 'geo_networks', registered_country_geoname_id::VARCHAR, count(*)
FROM geo_networks ANTI JOIN geo_locations ON registered_country_geoname_id = geo_locations.geoname_id
WHERE registered_country_geoname_id IS NOT NULL GROUP BY registered_country_geoname_id
