{{labelled_signals}}
SELECT signal_id, DayOfWeek AS DayOfWeek_supplied, dayname(DateTime) AS DayOfWeek_derived FROM typed
