{{labelled_signals}}
, g AS (
  SELECT Session, count(*) AS total_trades, count_if(Outcome = 'Win') AS wins,
         avg(CASE WHEN Outcome = 'Win' THEN ResultPips END) AS aw, avg(CASE WHEN Outcome = 'Loss' THEN ResultPips END) AS al
  FROM labelled WHERE Session IS NOT NULL GROUP BY Session
)
SELECT Session, {{metrics}} FROM g
