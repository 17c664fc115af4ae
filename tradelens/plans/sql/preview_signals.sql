{{labelled_signals}}
SELECT (row_number() OVER (ORDER BY signal_id))::INTEGER AS position, signal_id, DateTime, Symbol, EventType,
       Session, EntryPrice, StopLoss, TakeProfit
FROM typed ORDER BY signal_id LIMIT 5
