SELECT n.geoname_id, registered_country_geoname_id, located.country_name AS located_country,
       registered.country_name AS registered_country, count(*) AS network_count, min(network) AS first_network,
       arg_min(is_anonymous_proxy, network) AS first_is_proxy
FROM geo_networks n
LEFT JOIN geo_locations located ON located.geoname_id = n.geoname_id
LEFT JOIN geo_locations registered ON registered.geoname_id = n.registered_country_geoname_id
GROUP BY ALL
