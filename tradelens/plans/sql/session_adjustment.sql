{{labelled_signals}}
SELECT signal_id, Session, p_session FROM scored
