{{labelled_signals}}
, cur AS (
  SELECT signal_id, Outcome, ResultPips FROM (SELECT DISTINCT * FROM signal_outcomes)
  QUALIFY row_number() OVER (PARTITION BY signal_id ORDER BY reported_at DESC, outcome_id DESC) = 1
), j AS (
  SELECT e.* , c.Outcome, c.ResultPips FROM enriched e JOIN cur c USING (signal_id)
), keyed AS (
  SELECT 'Pattern' AS dimension, EventType AS group_key, Outcome, ResultPips FROM j
  UNION ALL SELECT 'Session', Session, Outcome, ResultPips FROM j
  UNION ALL SELECT 'DayOfWeek', DayOfWeek, Outcome, ResultPips FROM j
  UNION ALL SELECT 'Hour', Hour::VARCHAR, Outcome, ResultPips FROM j
), g AS (
  SELECT dimension, group_key, count(*) AS total_trades, count_if(Outcome = 'Win') AS wins,
         avg(CASE WHEN Outcome = 'Win' THEN ResultPips END) AS aw, avg(CASE WHEN Outcome = 'Loss' THEN ResultPips END) AS al
  FROM keyed WHERE group_key IS NOT NULL GROUP BY dimension, group_key
)
SELECT dimension, group_key, {{metrics}} FROM g
