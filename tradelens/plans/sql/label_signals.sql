{{labelled_signals}}
SELECT signal_id, SuccessProbability, u, Outcome, ResultPips FROM labelled
