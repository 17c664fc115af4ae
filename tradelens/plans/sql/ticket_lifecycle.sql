{{decoded_exchanges}}
, opened AS (
  SELECT ticket, msg_id AS opened_msg_id, sent_at AS opened_at, cmd[2] AS trade_type, cmd[3] AS symbol,
         row_number() OVER (PARTITION BY ticket ORDER BY sent_at, msg_id) AS rn
  FROM acks WHERE kind = 'TRADE' AND status = 'accepted'
), closes AS (
  SELECT ticket, count(*) AS close_attempts, min(CASE WHEN status = 'accepted' THEN sent_at END) AS closed_at
  FROM acks WHERE kind = 'CLOSE' AND ticket IS NOT NULL GROUP BY ticket
)
SELECT o.ticket, o.opened_msg_id, o.opened_at, o.trade_type, o.symbol, coalesce(c.close_attempts, 0) AS close_attempts,
       c.closed_at, c.closed_at IS NOT NULL AS is_closed
FROM opened o LEFT JOIN closes c USING (ticket) WHERE o.rn = 1
