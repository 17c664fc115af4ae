{{labelled_signals}}
SELECT signal_id, EventType, p_pattern FROM scored
