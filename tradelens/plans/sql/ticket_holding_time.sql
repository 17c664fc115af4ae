{{decoded_exchanges}}
, opened AS (
  SELECT ticket, sent_at AS opened_at, cmd[2] AS trade_type, cmd[3] AS symbol,
         row_number() OVER (PARTITION BY ticket ORDER BY sent_at, msg_id) AS rn
  FROM acks WHERE kind = 'TRADE' AND status = 'accepted'
), closes AS (
  SELECT ticket, min(sent_at) AS closed_at FROM acks WHERE kind = 'CLOSE' AND status = 'accepted' GROUP BY ticket
), held AS (
  SELECT o.symbol, o.trade_type, (epoch_us(c.closed_at) - epoch_us(o.opened_at)) / 1e6 / 3600.0 AS hours
  FROM opened o JOIN closes c USING (ticket) WHERE o.rn = 1
)
SELECT symbol, trade_type, count(*) AS n_closed, quantile_cont(hours, 0.5) AS median_hours,
       quantile_cont(hours, 0.9) AS p90_hours
FROM held GROUP BY symbol, trade_type
