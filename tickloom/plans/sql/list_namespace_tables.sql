SELECT 'prices' AS table_name, true AS is_external,
       'symbol,last_price,timestamp,volume,trade_conditions' AS column_names, count(*) AS row_count
FROM stored_trades
UNION ALL
SELECT 'messages', true, 'key,value,topic,partition,offset,timestamp,timestamptype', count(*) FROM price_messages
UNION ALL
SELECT 'frames', true, 'frame_id,connection_id,received_at,payload', count(*) FROM feed_frames
