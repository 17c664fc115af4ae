{{labelled_signals}}
, g AS (
  SELECT Year, Month, EventType, count(*) AS total_trades, count_if(Outcome = 'Win') AS wins,
         avg(CASE WHEN Outcome = 'Win' THEN ResultPips END) AS aw, avg(CASE WHEN Outcome = 'Loss' THEN ResultPips END) AS al
  FROM labelled WHERE Year IS NOT NULL AND Month IS NOT NULL AND EventType IS NOT NULL GROUP BY Year, Month, EventType
)
SELECT Year, Month, EventType, {{metrics}} FROM g
