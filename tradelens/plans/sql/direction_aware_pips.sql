{{labelled_signals}}
SELECT signal_id, Outcome, ResultPips_directed AS ResultPips FROM labelled
