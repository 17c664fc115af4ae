{{labelled_signals}}
, reports AS (
  SELECT DISTINCT o.outcome_id, o.signal_id, o.Outcome, o.ResultPips, o.reported_at, t.EventType
  FROM signal_outcomes o JOIN typed t USING (signal_id)
), valid AS (
  -- A report counts from its arrival until the next one for the same signal arrives.
  SELECT *, lead(reported_at) OVER (PARTITION BY signal_id ORDER BY reported_at, outcome_id) AS replaced_at FROM reports
), moments AS (
  SELECT DISTINCT EventType, DateTime FROM typed
), known AS (
  SELECT m.EventType, m.DateTime, count(*) AS trades, count_if(Outcome = 'Win') AS wins, avg(ResultPips) AS pips
  FROM moments m JOIN valid v ON v.EventType = m.EventType AND v.reported_at < m.DateTime
    AND (v.replaced_at IS NULL OR v.replaced_at >= m.DateTime)
  GROUP BY ALL
)
SELECT signal_id, coalesce(trades, 0) AS known_trades, coalesce(wins, 0) AS known_wins, wins / trades AS known_win_rate,
       pips AS known_avg_pips
FROM typed LEFT JOIN known USING (EventType, DateTime)
