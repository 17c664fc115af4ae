{{labelled_signals}}
, reports AS (
  SELECT DISTINCT o.*, t.EventType, date_trunc('month', t.DateTime)::DATE AS month_start
  FROM signal_outcomes o JOIN typed t USING (signal_id) WHERE t.EventType IS NOT NULL
), months AS (
  SELECT month_start, EventType, count(*) AS trades, coalesce(sum(ResultPips), 0) AS net_pips FROM (
    SELECT * FROM reports QUALIFY row_number() OVER (PARTITION BY signal_id ORDER BY reported_at DESC, outcome_id DESC) = 1)
  WHERE month_start IS NOT NULL GROUP BY ALL
), known AS (
  SELECT m.month_start, m.EventType, r.Outcome, r.ResultPips FROM months m
  JOIN reports r ON r.EventType = m.EventType AND r.reported_at < m.month_start
  QUALIFY row_number() OVER (PARTITION BY m.month_start, r.signal_id ORDER BY r.reported_at DESC, r.outcome_id DESC) = 1
), g AS (
  SELECT month_start, EventType, count(*) AS total_trades, count_if(Outcome = 'Win') AS wins,
         avg(CASE WHEN Outcome = 'Win' THEN ResultPips END) AS aw, avg(CASE WHEN Outcome = 'Loss' THEN ResultPips END) AS al
  FROM known GROUP BY ALL
), k AS (
  SELECT month_start, EventType, {{metrics}} FROM g
)
SELECT month_start, EventType, coalesce(total_trades, 0) AS known_trades, expectancy AS known_expectancy,
       coalesce(expectancy > 0, false) AS selected, trades, net_pips
FROM months LEFT JOIN k USING (month_start, EventType)
