{{labelled_signals}}
SELECT signal_id, Outcome, ResultPips_raw FROM labelled
