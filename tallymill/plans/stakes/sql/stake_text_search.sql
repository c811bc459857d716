WITH ships AS (
    SELECT token_id AS ship_id, ship_name, owner_address
    FROM token_registry
    WHERE contract = 'ship'
    QUALIFY row_number() OVER (PARTITION BY token_id ORDER BY registry_id DESC) = 1
), searched AS (
    SELECT ship_id, ship_name, unnest(['Amber drift', 'ÉLAN', 'heron 7']) AS search_text,
           regexp_split_to_array(lower(concat_ws(' ', owner_address, ship_name, ship_id)), '[^\pL\p{Nd}]') AS words
    FROM ships
)
SELECT search_text, stake_id, round_no, ship_id, ship_name
FROM stakes JOIN searched USING (ship_id)
WHERE list_has_all(words, string_split(lower(search_text), ' '))
