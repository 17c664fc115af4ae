{{labelled_signals}}
, w AS (
  SELECT e.signal_id, e.Symbol, e.EntryPrice, e.StopLoss, e.TakeProfit, s.u,
    CASE WHEN s.p_base IS NULL THEN NULL
         ELSE least(greatest(s.p_base + coalesce(pw.adjustment, 0.0) + coalesce(sw.adjustment, 0.0), 0.25::DOUBLE),
                    0.75::DOUBLE) END AS SuccessProbability
  FROM enriched e JOIN steps s USING (signal_id)
  LEFT JOIN pattern_weights pw ON pw.pattern = e.EventType
  LEFT JOIN session_weights sw ON sw.session = e.Session
), o AS (
  SELECT *, CASE WHEN SuccessProbability IS NOT NULL AND u < SuccessProbability THEN 'Win' ELSE 'Loss' END AS Outcome
  FROM w
)
SELECT signal_id, SuccessProbability, u, Outcome,
  (CASE WHEN Outcome = 'Win' THEN (TakeProfit - EntryPrice) * 10000.0::DOUBLE
        ELSE (EntryPrice - StopLoss) * -10000.0::DOUBLE END)
    / CASE WHEN contains(Symbol, 'JPY') THEN 100.0::DOUBLE ELSE 1.0::DOUBLE END AS ResultPips
FROM o
