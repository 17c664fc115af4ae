{{labelled_signals}}
, axis AS (
  SELECT * FROM (VALUES ('Monday', 1), ('Tuesday', 2), ('Wednesday', 3), ('Thursday', 4), ('Friday', 5),
                        ('Saturday', 6), ('Sunday', 7)) AS a(DayOfWeek, position)
), g AS (
  SELECT lower(DayOfWeek) AS d, count(*) AS n, avg(ResultPips) AS ResultPips
  FROM labelled WHERE DayOfWeek IS NOT NULL GROUP BY lower(DayOfWeek)
)
SELECT a.DayOfWeek, a.position::INTEGER AS position, g.ResultPips
FROM axis a LEFT JOIN g ON g.d = lower(a.DayOfWeek)
WHERE a.position <= 5 OR g.n IS NOT NULL
