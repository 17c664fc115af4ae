{{decoded_exchanges}}
, opened AS (
  SELECT ticket, sent_at AS opened_at, cmd[3] AS symbol, coalesce({{num:cmd[4]}}, 0) AS lots FROM acks
  WHERE kind = 'TRADE' AND status = 'accepted' QUALIFY row_number() OVER (PARTITION BY ticket ORDER BY sent_at, msg_id) = 1
), closes AS (
  SELECT ticket, min(sent_at) AS closed_at FROM acks WHERE kind = 'CLOSE' AND status = 'accepted' GROUP BY ticket
), held AS (
  SELECT * FROM opened LEFT JOIN closes USING (ticket) WHERE symbol IS NOT NULL AND (closed_at IS NULL OR closed_at > opened_at)
), moments AS (
  SELECT symbol, opened_at AS moment FROM held UNION SELECT symbol, closed_at FROM held WHERE closed_at IS NOT NULL
), days AS (
  SELECT DISTINCT symbol, moment::DATE AS trade_date FROM moments
), asked AS (
  -- The sum only rises at changes, so the changes and the start of the day show the peak.
  SELECT symbol, moment::DATE AS trade_date, moment FROM moments UNION SELECT symbol, trade_date, trade_date::TIMESTAMP FROM days
), sums AS (
  SELECT a.symbol, a.trade_date, a.moment, coalesce(sum(lots), 0) AS lots, count(h.ticket) AS positions
  FROM asked a LEFT JOIN held h ON h.symbol = a.symbol AND h.opened_at <= a.moment AND (h.closed_at IS NULL OR h.closed_at > a.moment)
  GROUP BY ALL
)
SELECT d.symbol, d.trade_date,
       (SELECT count(*) FROM held h WHERE h.symbol = d.symbol AND h.opened_at::DATE = d.trade_date) AS n_opened,
       (SELECT count(*) FROM held h WHERE h.symbol = d.symbol AND h.closed_at::DATE = d.trade_date) AS n_closed,
       round(max(s.lots), 8) AS peak_lots, round(arg_max(s.lots, s.moment), 8) AS end_lots, arg_max(s.positions, s.moment) AS end_positions
FROM days d JOIN sums s USING (symbol, trade_date) GROUP BY d.symbol, d.trade_date
