{{labelled_signals}}
, timed AS (
  SELECT DISTINCT signal_id, EventType, DateTime, Outcome FROM labelled WHERE EventType IS NOT NULL AND DateTime IS NOT NULL
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY EventType ORDER BY DateTime, signal_id)
    - row_number() OVER (PARTITION BY EventType, Outcome ORDER BY DateTime, signal_id) AS run
  FROM timed
), runs AS (
  SELECT EventType, run, count(*) AS losses, min(DateTime) AS start FROM numbered WHERE Outcome = 'Loss' GROUP BY ALL
), longest AS (
  SELECT EventType, count(*) AS n_streaks, max(losses) AS longest_streak FROM runs GROUP BY ALL
)
SELECT t.EventType, count(*) AS n_signals, count(*) FILTER (Outcome = 'Loss') AS n_losses,
       coalesce(any_value(n_streaks), 0) AS n_streaks, coalesce(any_value(longest_streak), 0) AS longest_streak,
       any_value((SELECT min(r.start) FROM runs r WHERE r.EventType = t.EventType AND r.losses = l.longest_streak)) AS longest_start
FROM timed t LEFT JOIN longest l USING (EventType) GROUP BY t.EventType
