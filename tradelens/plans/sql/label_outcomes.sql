{{labelled_signals}}
SELECT signal_id, u, Outcome FROM labelled
