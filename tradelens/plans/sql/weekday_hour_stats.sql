{{labelled_signals}}
, g AS (
  SELECT dayname(DateTime) AS Weekday, Hour, count(*) AS total_trades, count_if(Outcome = 'Win') AS wins,
         avg(CASE WHEN Outcome = 'Win' THEN ResultPips END) AS aw, avg(CASE WHEN Outcome = 'Loss' THEN ResultPips END) AS al
  FROM labelled WHERE DateTime IS NOT NULL GROUP BY 1, 2
)
SELECT Weekday, Hour, {{metrics}} FROM g
