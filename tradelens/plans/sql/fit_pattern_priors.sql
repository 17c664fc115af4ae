{{labelled_signals}}
, cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY signal_id ORDER BY reported_at DESC, outcome_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM signal_outcomes)) WHERE rn = 1
), j AS (
  SELECT t.EventType, c.Outcome FROM typed t JOIN cur c USING (signal_id)
  WHERE c.Outcome IN ('Win', 'Loss') AND t.EventType IS NOT NULL
), g AS (
  SELECT EventType AS pattern, count(*) AS n, count_if(Outcome = 'Win') AS w FROM j GROUP BY EventType
)
SELECT pattern, n, w::DOUBLE / n - (SELECT sum(w)::DOUBLE / sum(n) FROM g) AS adjustment, w::DOUBLE / n AS prior
FROM g
