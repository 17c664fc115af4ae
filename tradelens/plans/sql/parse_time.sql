{{labelled_signals}}
SELECT r.signal_id, r.DateTime AS DateTime_text, t.DateTime
FROM raw r JOIN typed t USING (signal_id)
