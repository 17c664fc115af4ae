{{labelled_signals}}
SELECT 0.05::DOUBLE * floor((SuccessProbability + 1e-9::DOUBLE) / 0.05::DOUBLE) AS band_lo, count(*) AS n,
       avg(SuccessProbability) AS mean_probability, count_if(Outcome = 'Win')::DOUBLE / count(*) AS win_rate
FROM labelled WHERE SuccessProbability IS NOT NULL GROUP BY 1
