{{labelled_signals}}
, g AS (
  SELECT Hour, count(*) AS total_trades, count_if(Outcome = 'Win') AS wins,
         avg(CASE WHEN Outcome = 'Win' THEN ResultPips END) AS aw, avg(CASE WHEN Outcome = 'Loss' THEN ResultPips END) AS al
  FROM labelled WHERE Hour IS NOT NULL GROUP BY Hour
)
SELECT Hour, {{metrics}} FROM g
