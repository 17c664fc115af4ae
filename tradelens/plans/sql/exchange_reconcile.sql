{{decoded_exchanges}}
SELECT msg_id, sent_at, kind, status, ticket FROM acks
