{{labelled_signals}}
, g AS (
  SELECT DayOfWeek, count(*) AS total_trades, count_if(Outcome = 'Win') AS wins,
         avg(CASE WHEN Outcome = 'Win' THEN ResultPips END) AS aw, avg(CASE WHEN Outcome = 'Loss' THEN ResultPips END) AS al
  FROM labelled WHERE DayOfWeek IS NOT NULL GROUP BY DayOfWeek
)
SELECT DayOfWeek, {{metrics}} FROM g
