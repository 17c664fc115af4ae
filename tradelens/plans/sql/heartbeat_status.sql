SELECT msg_id, sent_at,
       CASE WHEN reply IS NULL THEN 'timeout' WHEN reply = 'PONG' THEN 'alive' ELSE 'unexpected' END AS status
FROM exchange_log WHERE command = 'PING'
