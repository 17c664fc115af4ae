{{labelled_signals}}
, g AS (
  SELECT EventType, count(*) AS total_trades, count_if(Outcome = 'Win') AS wins,
         avg(CASE WHEN Outcome = 'Win' THEN ResultPips_directed END) AS aw, avg(CASE WHEN Outcome = 'Loss' THEN ResultPips_directed END) AS al
  FROM labelled WHERE EventType IS NOT NULL GROUP BY EventType
)
SELECT EventType, {{metrics}} FROM g
