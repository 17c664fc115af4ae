{{labelled_signals}}
SELECT Hour, avg(ResultPips) AS ResultPips FROM labelled WHERE Hour IS NOT NULL GROUP BY Hour
