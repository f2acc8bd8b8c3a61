SELECT topic, "partition", "offset", make_timestamp(epoch_us("timestamp")) AS sent_at, "key", "value",
       CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END AS body
FROM (SELECT *, try(decode("value")) AS body FROM price_messages)
