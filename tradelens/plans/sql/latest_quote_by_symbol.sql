{{decoded_replies}}
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY received_at DESC, msg_id DESC) AS rn
  FROM quote WHERE symbol IS NOT NULL
)
SELECT symbol, msg_id, received_at, bid, ask, ask - bid AS spread FROM ranked WHERE rn = 1
