{{labelled_signals}}
, flags AS (
  SELECT r.signal_id, c.column_name, c.raw_value, c.parsed_null
  FROM raw r JOIN typed t USING (signal_id),
  LATERAL (VALUES ('DateTime', r.DateTime, t.DateTime IS NULL), ('Price', r.Price, t.Price IS NULL),
                  ('EntryPrice', r.EntryPrice, t.EntryPrice IS NULL), ('StopLoss', r.StopLoss, t.StopLoss IS NULL),
                  ('TakeProfit', r.TakeProfit, t.TakeProfit IS NULL), ('ATR', r.ATR, t.ATR IS NULL),
                  ('Volume', r.Volume, t.Volume IS NULL)) AS c(column_name, raw_value, parsed_null)
), marked AS (
  SELECT column_name, raw_value IS NULL OR raw_value IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan',
         'None', '#N/A', '<NA>') AS missing, parsed_null
  FROM flags
)
SELECT column_name, count(*) AS n_rows, count_if(missing) AS n_missing, count_if(NOT missing AND parsed_null) AS n_invalid
FROM marked GROUP BY column_name
UNION ALL
SELECT '_rows', count(*), 0, count(*) - count(DISTINCT signal_id) FROM signal_log
