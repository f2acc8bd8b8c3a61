SELECT "partition", "offset",
       CASE WHEN "value" IS NULL THEN 'null_value' WHEN body IS NULL THEN 'invalid_json' ELSE 'missing_key' END
           AS reason,
       CASE WHEN body IS NOT NULL THEN array_to_string(absent, ',') END AS missing_keys,
       octet_length("value")::INTEGER AS value_bytes
FROM judged_messages
WHERE NOT good
