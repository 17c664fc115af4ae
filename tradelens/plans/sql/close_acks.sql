{{decoded_exchanges}}
SELECT msg_id, ticket, status FROM acks WHERE kind = 'CLOSE'
