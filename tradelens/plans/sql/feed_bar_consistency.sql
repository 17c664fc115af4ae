{{decoded_replies}}
SELECT 'feed_replies' AS source, msg_id, bar_index, bar_time, open, high, low, close,
       high < greatest(open, close) AS high_too_low, low > least(open, close) AS low_too_high
FROM bar WHERE high < greatest(open, close) OR low > least(open, close)
UNION ALL
SELECT * FROM ({{backfill_replies}}
  SELECT 'feed_backfill', msg_id, bar_index, bar_time, open, high, low, close,
         high < greatest(open, close), low > least(open, close)
  FROM bar WHERE high < greatest(open, close) OR low > least(open, close))
