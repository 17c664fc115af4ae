{{labelled_signals}}
, cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY signal_id ORDER BY reported_at DESC, outcome_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM signal_outcomes)) WHERE rn = 1
), j AS (
  SELECT t.EventType, c.Outcome, c.ResultPips FROM typed t JOIN cur c USING (signal_id)
), g AS (
  SELECT EventType, count(*) AS total_trades, count_if(Outcome = 'Win') AS wins,
         avg(CASE WHEN Outcome = 'Win' THEN ResultPips END) AS aw, avg(CASE WHEN Outcome = 'Loss' THEN ResultPips END) AS al
  FROM j WHERE EventType IS NOT NULL GROUP BY EventType
)
SELECT EventType, {{metrics}} FROM g
