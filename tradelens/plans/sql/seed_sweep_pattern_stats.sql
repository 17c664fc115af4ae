{{labelled_signals}}
, s AS (
  SELECT l.signal_id, l.EventType, l.Symbol, l.EntryPrice, l.StopLoss, l.TakeProfit, l.SuccessProbability, seed,
         (('0x' || substr(md5(seed::VARCHAR || ':outcome:' || l.signal_id::VARCHAR), 1, 13))::BIGINT + 0.5::DOUBLE)
           / 4503599627370496::DOUBLE AS us
  FROM labelled l, range(1, 21) AS r(seed)
  WHERE l.EventType IS NOT NULL
), o AS (
  SELECT *, CASE WHEN SuccessProbability IS NOT NULL AND us < SuccessProbability THEN 'Win' ELSE 'Loss' END AS Outcome
  FROM s
), p AS (
  SELECT *, (CASE WHEN Outcome = 'Win' THEN (TakeProfit - EntryPrice) * 10000.0::DOUBLE
                  ELSE (EntryPrice - StopLoss) * -10000.0::DOUBLE END)
            / CASE WHEN contains(Symbol, 'JPY') THEN 100.0::DOUBLE ELSE 1.0::DOUBLE END AS ResultPips
  FROM o
), g AS (
  SELECT EventType, seed, count(*) AS total_trades, count_if(Outcome = 'Win') AS wins,
         avg(CASE WHEN Outcome = 'Win' THEN ResultPips END) AS aw, avg(CASE WHEN Outcome = 'Loss' THEN ResultPips END) AS al
  FROM p GROUP BY EventType, seed
), m AS (
  SELECT EventType, seed, {{metrics}} FROM g
)
SELECT EventType, count(*)::INTEGER AS n_seeds, avg(win_rate) AS win_rate_mean, min(win_rate) AS win_rate_min,
       max(win_rate) AS win_rate_max, avg(expectancy) AS expectancy_mean, min(expectancy) AS expectancy_min,
       max(expectancy) AS expectancy_max
FROM m GROUP BY EventType
