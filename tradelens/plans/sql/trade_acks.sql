{{decoded_exchanges}}
SELECT msg_id, status, ticket FROM acks WHERE kind = 'TRADE'
