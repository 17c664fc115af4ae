WITH r AS (SELECT DISTINCT * FROM signal_outcomes),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY signal_id ORDER BY reported_at DESC, outcome_id DESC) AS rn,
         count(*) OVER (PARTITION BY signal_id) AS n_reports
  FROM r
)
SELECT signal_id, outcome_id, Outcome, ResultPips, closed_at, reported_at, n_reports FROM ranked WHERE rn = 1
