{{price_history}}
SELECT symbol, timeframe, time_bucket(to_minutes(minutes), bar_time, TIMESTAMP '2000-01-01') AS start_time,
       arg_min(open, bar_time) AS open, max(high) AS high, min(low) AS low, arg_max(close, bar_time) AS close,
       sum(volume)::BIGINT AS volume, count(*) AS n_bars
FROM history, (VALUES ('M5', 5), ('M15', 15), ('H1', 60), ('H4', 240)) f(timeframe, minutes)
GROUP BY ALL
