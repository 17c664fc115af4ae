{{labelled_signals}}
, cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY signal_id ORDER BY reported_at DESC, outcome_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM signal_outcomes)) WHERE rn = 1
)
SELECT 0.05::DOUBLE * floor((l.SuccessProbability + 1e-9::DOUBLE) / 0.05::DOUBLE) AS band_lo, count(*) AS n,
       avg(l.SuccessProbability) AS mean_probability, count_if(c.Outcome = 'Win')::DOUBLE / count(*) AS real_win_rate
FROM labelled l JOIN cur c USING (signal_id)
WHERE c.Outcome IN ('Win', 'Loss') AND l.SuccessProbability IS NOT NULL
GROUP BY 1
