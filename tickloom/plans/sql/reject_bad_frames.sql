SELECT frame_id, -1 AS "position", if(body IS NULL, 'invalid_json', 'no_data') AS reason, NULL AS missing_keys
FROM frame_objects
WHERE elements IS NULL
UNION ALL
SELECT frame_id, "position", if(is_object, 'missing_key', 'not_object'),
       CASE WHEN is_object THEN array_to_string(absent, ',') END
FROM frame_elements
WHERE NOT is_trade
