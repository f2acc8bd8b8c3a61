SELECT *,
       list_filter(['symbol', 'last_price', 'timestamp', 'volume', 'trade_conditions'],
                   lambda name: NOT list_contains(json_keys(body), name)) AS absent,
       body IS NOT NULL AND absent = [] AS good
FROM message_objects
WHERE topic = 'price'
