{{labelled_signals}}
, cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY signal_id ORDER BY reported_at DESC, outcome_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM signal_outcomes)) WHERE rn = 1
), j AS (
  SELECT l.EventType, l.Outcome AS synthetic, c.Outcome AS real FROM labelled l JOIN cur c USING (signal_id)
  WHERE c.Outcome IN ('Win', 'Loss') AND l.EventType IS NOT NULL
)
SELECT EventType, count(*) AS n, count_if(synthetic = 'Win')::DOUBLE / count(*) AS synthetic_win_rate,
       count_if(real = 'Win')::DOUBLE / count(*) AS real_win_rate,
       count_if(real = 'Win')::DOUBLE / count(*) - count_if(synthetic = 'Win')::DOUBLE / count(*) AS gap
FROM j GROUP BY EventType
