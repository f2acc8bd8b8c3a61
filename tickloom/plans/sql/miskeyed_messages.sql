WITH keyed AS (
    SELECT *, body ->> 'symbol' AS symbol,
           CASE WHEN try(json_type(decode("key"))) = 'VARCHAR' THEN try(decode("key") ->> '$') END AS key_symbol
    FROM message_objects
    WHERE topic = 'price' AND json_type(body, '$.symbol') = 'VARCHAR'
)
SELECT "partition", "offset", symbol,
       CASE WHEN "key" IS NULL THEN 'no_key' WHEN key_symbol IS NULL THEN 'not_json_string' ELSE 'other_symbol' END
           AS problem,
       key_symbol
FROM keyed
WHERE symbol <> 'None' AND key_symbol IS DISTINCT FROM symbol
