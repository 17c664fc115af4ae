{{labelled_signals}}
SELECT signal_id, RRR, p_base FROM scored
