{{labelled_signals}}
SELECT signal_id, Hour, Minute, Day, Month, Year FROM enriched
