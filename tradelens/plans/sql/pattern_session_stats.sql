{{labelled_signals}}
, g AS (
  SELECT EventType, Session, count(*) AS total_trades, count_if(Outcome = 'Win') AS wins,
         avg(CASE WHEN Outcome = 'Win' THEN ResultPips END) AS aw, avg(CASE WHEN Outcome = 'Loss' THEN ResultPips END) AS al
  FROM labelled WHERE EventType IS NOT NULL AND Session IS NOT NULL GROUP BY EventType, Session
)
SELECT EventType, Session, {{metrics}} FROM g
