{{labelled_signals}}
SELECT signal_id, RRR FROM enriched
