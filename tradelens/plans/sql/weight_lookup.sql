{{labelled_signals}}
SELECT t.signal_id, t.EventType, t.Session, coalesce(pw.adjustment, 0.0) AS pattern_adjustment,
       coalesce(pw.prior, 0.5) AS prior, coalesce(sw.adjustment, 0.0) AS session_adjustment
FROM typed t LEFT JOIN pattern_weights pw ON pw.pattern = t.EventType
LEFT JOIN session_weights sw ON sw.session = t.Session
