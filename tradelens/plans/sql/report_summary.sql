{{labelled_signals}}
, keyed AS (
  SELECT 'Pattern' AS dimension, EventType AS group_key, Outcome, ResultPips FROM labelled
  UNION ALL SELECT 'Session', Session, Outcome, ResultPips FROM labelled
  UNION ALL SELECT 'DayOfWeek', DayOfWeek, Outcome, ResultPips FROM labelled
  UNION ALL SELECT 'Hour', Hour::VARCHAR, Outcome, ResultPips FROM labelled
), g AS (
  SELECT dimension, group_key, count(*) AS total_trades, count_if(Outcome = 'Win') AS wins,
         avg(CASE WHEN Outcome = 'Win' THEN ResultPips END) AS aw, avg(CASE WHEN Outcome = 'Loss' THEN ResultPips END) AS al
  FROM keyed WHERE group_key IS NOT NULL GROUP BY dimension, group_key
), m AS (
  SELECT dimension, group_key, {{metrics}} FROM g
), r AS (
  SELECT dimension, group_key, total_trades,
         round(100.0::DOUBLE * win_rate, 2) + 0.0::DOUBLE AS win_rate_pct,
         round(expectancy, 2) + 0.0::DOUBLE AS expectancy_pips
  FROM m
)
SELECT dimension, group_key, total_trades, win_rate_pct, expectancy_pips,
       dimension || ': ' || group_key || ', ' || total_trades::VARCHAR || ' trades, '
       || printf('%.2f', win_rate_pct) || '% won, expectancy '
       || coalesce(printf('%.2f', expectancy_pips), 'n/a') || ' pips' AS line
FROM r
