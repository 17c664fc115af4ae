SELECT order_id, 'CLOSE|' || ticket::VARCHAR AS command, wait_response FROM close_intents
