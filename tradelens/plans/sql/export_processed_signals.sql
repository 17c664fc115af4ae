{{labelled_signals}}
SELECT signal_id, logged_at, DateTime, Symbol, EventType, Session, DayOfWeek, Price, EntryPrice, StopLoss,
       TakeProfit, ATR, Volume, Timeframe, Comment, Hour, Minute, Day, Month, Year, RRR, Outcome, ResultPips
FROM labelled
