SELECT order_id, 'trade' AS kind,
       'TRADE|' || trade_type || '|' || symbol || '|'
       || regexp_replace(volume::DECIMAL(38, 8)::VARCHAR, '\.?0+$', '') || '|'
       || regexp_replace(coalesce(price, 0.0)::DECIMAL(38, 8)::VARCHAR, '\.?0+$', '') AS command,
       CASE WHEN wait_response THEN 'confirmed' ELSE 'push' END AS channel
FROM trade_intents
UNION ALL
SELECT order_id, 'close', 'CLOSE|' || ticket::VARCHAR, CASE WHEN wait_response THEN 'confirmed' ELSE 'push' END
FROM close_intents
