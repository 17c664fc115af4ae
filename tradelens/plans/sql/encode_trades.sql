SELECT order_id,
       'TRADE|' || trade_type || '|' || symbol || '|'
       || regexp_replace(volume::DECIMAL(38, 8)::VARCHAR, '\.?0+$', '') || '|'
       || regexp_replace(coalesce(price, 0.0)::DECIMAL(38, 8)::VARCHAR, '\.?0+$', '') AS command,
       wait_response
FROM trade_intents
