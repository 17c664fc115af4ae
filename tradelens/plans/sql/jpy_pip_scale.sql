{{labelled_signals}}
SELECT signal_id, Symbol, ResultPips FROM labelled
