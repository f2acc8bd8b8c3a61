SELECT *,
       coalesce(json_type(element) = 'OBJECT', false) AS is_object,
       list_filter(['s', 'p', 't', 'v', 'c'], lambda name: NOT list_contains(json_keys(element), name)) AS absent,
       is_object AND absent = [] AS is_trade
FROM (
    SELECT frame_id, connection_id, received_at,
           (generate_subscripts(elements, 1) - 1)::INTEGER AS "position", unnest(elements) AS element
    FROM frame_objects
)
