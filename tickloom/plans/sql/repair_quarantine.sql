WITH unpacked AS (
    SELECT CASE try(json_type(whole))
               WHEN 'VARCHAR' THEN try(whole ->> '$')
               WHEN 'ARRAY' THEN try(CASE WHEN json_array_length(whole) = 1 THEN (whole -> 0)::VARCHAR END)
               ELSE whole
           END AS content
    FROM (SELECT try(decode("value")) AS whole FROM judged_messages WHERE NOT good)
),
listed AS (
    SELECT map_from_entries(list_transform(json_keys(content), lambda name: (lower(name), content ->> name))) AS fields
    FROM (SELECT CASE WHEN try(json_type(content)) = 'OBJECT' THEN content END AS content FROM unpacked)
)
SELECT fields['symbol'] AS symbol, fields['last_price'] AS last_price, fields['timestamp'] AS "timestamp",
       fields['volume'] AS volume,
       if(map_contains(fields, 'trade_conditions'), fields['trade_conditions'], 'None') AS trade_conditions
FROM listed
WHERE list_has_all(map_keys(fields), ['symbol', 'last_price', 'timestamp', 'volume'])
