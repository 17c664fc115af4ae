{{labelled_signals}}
, g AS (
  SELECT EventType, count_if(Outcome = 'Win')::DOUBLE / count(*) AS WinRate
  FROM labelled WHERE EventType IS NOT NULL GROUP BY EventType
)
SELECT EventType, WinRate, (row_number() OVER (ORDER BY WinRate DESC, EventType COLLATE "C" ASC))::INTEGER AS position
FROM g
