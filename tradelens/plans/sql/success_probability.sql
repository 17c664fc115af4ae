{{labelled_signals}}
SELECT signal_id, SuccessProbability FROM scored
