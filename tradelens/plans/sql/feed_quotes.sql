{{decoded_replies}}
SELECT msg_id, received_at, symbol, bid, ask FROM quote
