{{decoded_replies}}
, ordered AS (
  SELECT symbol, received_at,
         epoch_us(received_at) / 1e6 - lag(epoch_us(received_at) / 1e6) OVER (PARTITION BY symbol ORDER BY received_at, msg_id) AS gap
  FROM quote WHERE symbol IS NOT NULL
)
SELECT symbol, count(*) AS n_quotes, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       max(gap) AS max_gap_seconds
FROM ordered GROUP BY symbol
