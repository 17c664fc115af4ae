{{decoded_exchanges}}
SELECT msg_id, sent_at, kind, command FROM decoded
WHERE wait_response AND msg_id NOT IN (
  SELECT msg_id FROM exchange_times JOIN exchange_log USING (msg_id)
  WHERE replied_at BETWEEN sent_at AND sent_at + INTERVAL 10 SECONDS)
