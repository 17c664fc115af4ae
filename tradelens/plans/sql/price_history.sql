-- Shared steps: the usable bars of all captured replies, and the latest one for each symbol and time.
WITH captured AS (
  SELECT * FROM ({{decoded_replies}}
    SELECT 0 AS rank, quote.symbol, quote.received_at, bar.* FROM bar JOIN quote USING (msg_id))
  UNION ALL
  SELECT * FROM ({{backfill_replies}}
    SELECT 1 AS rank, quote.symbol, quote.received_at, bar.* FROM bar JOIN quote USING (msg_id))
), usable AS (
  SELECT * EXCLUDE (bar_time), try_strptime(bar_time, '%Y.%m.%d %H:%M') AS bar_time FROM captured
  WHERE regexp_full_match(bar_time, '[0-9]{4}\.[0-9]{1,2}\.[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}')
    AND high >= greatest(open, close) AND low <= least(open, close)
), history AS (
  SELECT symbol, bar_time, open, high, low, close, volume, received_at,
         count(*) OVER (PARTITION BY symbol, bar_time) AS n_captures
  FROM usable WHERE bar_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, bar_time
                             ORDER BY received_at DESC, rank DESC, msg_id DESC, bar_index DESC) = 1
)
