{{price_history}}
, signals AS (
  SELECT *, CASE WHEN StopLoss < EntryPrice AND EntryPrice < TakeProfit THEN 'long'
                 WHEN StopLoss > EntryPrice AND EntryPrice > TakeProfit THEN 'short' END AS side
  FROM ({{labelled_signals}} SELECT * FROM typed)
), reached AS (
  SELECT s.signal_id, min(b.bar_time) AS exit_time,
         arg_min(CASE side WHEN 'long' THEN b.low <= StopLoss ELSE b.high >= StopLoss END, b.bar_time) AS stopped
  FROM signals s JOIN history b ON b.symbol = s.Symbol AND b.bar_time > s.DateTime
    AND (b.high >= greatest(StopLoss, TakeProfit) OR b.low <= least(StopLoss, TakeProfit))
  WHERE side IS NOT NULL GROUP BY s.signal_id
)
SELECT signal_id, side, exit_time, CASE WHEN stopped THEN 'Loss' WHEN NOT stopped THEN 'Win' END AS Outcome,
       CASE WHEN stopped THEN -abs(EntryPrice - StopLoss) WHEN NOT stopped THEN abs(TakeProfit - EntryPrice) END * 10000::DOUBLE
         / CASE WHEN contains(Symbol, 'JPY') THEN 100::DOUBLE ELSE 1::DOUBLE END AS ResultPips
FROM signals LEFT JOIN reached USING (signal_id)
