WITH r AS (SELECT DISTINCT * FROM signal_outcomes),
latest AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY signal_id ORDER BY reported_at DESC, outcome_id DESC) = 1),
days AS (
  SELECT closed_at::DATE AS close_date, count(*) AS trades, coalesce(sum(ResultPips), 0) AS net_pips FROM latest GROUP BY ALL
), totals AS (
  SELECT *, sum(net_pips) OVER (ORDER BY close_date) AS total_pips FROM days
)
SELECT *, greatest(max(total_pips) OVER (ORDER BY close_date), 0) - total_pips AS drawdown_pips FROM totals
