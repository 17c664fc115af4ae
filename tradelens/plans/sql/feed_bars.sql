{{decoded_replies}}
SELECT msg_id, bar_index, bar_time, open, high, low, close, volume FROM bar
