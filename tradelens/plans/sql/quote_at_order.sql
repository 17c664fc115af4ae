{{decoded_replies}}
, latest AS (
  SELECT t.*, q.msg_id, q.bid, q.ask, q.received_at,
         row_number() OVER (PARTITION BY t.order_id ORDER BY q.received_at DESC, q.msg_id DESC) AS rn
  FROM trade_intents t LEFT JOIN quote q ON q.symbol = t.symbol AND q.received_at <= t.created_at
)
SELECT order_id, msg_id AS quote_msg_id, bid, ask, epoch_us(created_at) / 1e6 - epoch_us(received_at) / 1e6 AS quote_age_seconds,
       CASE trade_type WHEN 'BUY' THEN ask WHEN 'SELL' THEN bid WHEN 'BUYLIMIT' THEN price WHEN 'SELLLIMIT' THEN price END
         AS expected_price
FROM latest WHERE rn = 1
