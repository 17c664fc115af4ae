{{decoded_replies}}
SELECT d.msg_id, d.received_at, d.status, q.symbol, q.bid, q.ask,
       CASE WHEN d.status = 'ok' THEN len(d.bars) ELSE 0 END::BIGINT AS bars
FROM decoded d LEFT JOIN quote q USING (msg_id)
