{{decoded_replies}}
, b AS (
  SELECT msg_id, list({'time': bar_time, 'open': open, 'high': high, 'low': low, 'close': close, 'volume': volume}
                      ORDER BY bar_index) AS bars
  FROM bar GROUP BY msg_id
)
SELECT d.msg_id, d.received_at,
       CASE WHEN q.msg_id IS NOT NULL THEN {'symbol': q.symbol, 'bid': q.bid, 'ask': q.ask} END AS price,
       coalesce(b.bars, []) AS bars
FROM decoded d LEFT JOIN quote q USING (msg_id) LEFT JOIN b USING (msg_id)
WHERE d.status = 'ok'
