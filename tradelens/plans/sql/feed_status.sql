{{decoded_replies}}
SELECT msg_id, received_at, status,
       CASE WHEN status = 'ok' THEN len(quotes) ELSE 0 END::BIGINT AS n_quote_lines,
       CASE WHEN status = 'ok' THEN len(bars) ELSE 0 END::BIGINT AS n_bar_lines
FROM decoded
