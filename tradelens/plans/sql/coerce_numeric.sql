{{labelled_signals}}
SELECT signal_id, Price, EntryPrice, StopLoss, TakeProfit, ATR, Volume FROM typed
