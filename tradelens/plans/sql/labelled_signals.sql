-- Shared steps: distinct stored rows, typed values, enrichment and synthetic labels.
WITH raw AS (
  SELECT DISTINCT * FROM signal_log
),
typed AS (
  SELECT signal_id, logged_at,
    CASE WHEN regexp_full_match(DateTime, '[0-9]{4}\.[0-9]{1,2}\.[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}')
         THEN try_strptime(DateTime, '%Y.%m.%d %H:%M') END AS DateTime,
    Symbol, EventType, Session, DayOfWeek,
    {{num:Price}} AS Price, {{num:EntryPrice}} AS EntryPrice, {{num:StopLoss}} AS StopLoss,
    {{num:TakeProfit}} AS TakeProfit, {{num:ATR}} AS ATR, {{num:Volume}} AS Volume,
    Timeframe, Comment
  FROM raw
),
enriched AS (
  SELECT *,
    hour(DateTime)::INTEGER AS Hour, minute(DateTime)::INTEGER AS Minute, day(DateTime)::INTEGER AS Day,
    month(DateTime)::INTEGER AS Month, year(DateTime)::INTEGER AS Year,
    CASE WHEN EntryPrice IS NULL OR StopLoss IS NULL OR TakeProfit IS NULL THEN NULL
         WHEN EntryPrice - StopLoss = 0 THEN CASE WHEN TakeProfit - EntryPrice <> 0 THEN 'inf'::DOUBLE END
         ELSE abs((TakeProfit - EntryPrice) / (EntryPrice - StopLoss)) END AS RRR
  FROM typed
),
steps AS (
  SELECT *,
    CASE WHEN RRR IS NULL THEN NULL
         ELSE least(greatest(0.5::DOUBLE - (RRR - 2.0::DOUBLE) * 0.05::DOUBLE, 0.3::DOUBLE), 0.7::DOUBLE) END AS p_base,
    CASE EventType
      WHEN 'BullishEngulfing' THEN 0.05::DOUBLE WHEN 'BearishEngulfing' THEN 0.05::DOUBLE
      WHEN 'BullishSweep' THEN 0.03::DOUBLE WHEN 'BearishSweep' THEN 0.03::DOUBLE
      WHEN 'BullishBreakout' THEN 0.07::DOUBLE WHEN 'BearishBreakout' THEN 0.07::DOUBLE
      WHEN 'SupportRetest' THEN 0.08::DOUBLE WHEN 'ResistanceRetest' THEN 0.08::DOUBLE
      WHEN 'BullishEMACross' THEN 0.02::DOUBLE WHEN 'BearishEMACross' THEN 0.02::DOUBLE
      WHEN 'HighVolumeBullish' THEN 0.06::DOUBLE WHEN 'HighVolumeBearish' THEN 0.06::DOUBLE
      WHEN 'LowVolume' THEN -0.05::DOUBLE ELSE 0.0::DOUBLE END AS w_pattern,
    CASE Session WHEN 'Asian' THEN -0.02::DOUBLE WHEN 'European' THEN 0.03::DOUBLE
      WHEN 'American' THEN 0.02::DOUBLE ELSE 0.0::DOUBLE END AS w_session,
    (('0x' || substr(md5('42:outcome:' || signal_id::VARCHAR), 1, 13))::BIGINT + 0.5::DOUBLE)
      / 4503599627370496::DOUBLE AS u
  FROM enriched
),
scored AS (
  SELECT *, p_base + w_pattern AS p_pattern, (p_base + w_pattern) + w_session AS p_session,
    CASE WHEN p_base IS NULL THEN NULL
         ELSE least(greatest((p_base + w_pattern) + w_session, 0.25::DOUBLE), 0.75::DOUBLE) END AS SuccessProbability
  FROM steps
),
outcomes AS (
  SELECT *, CASE WHEN SuccessProbability IS NOT NULL AND u < SuccessProbability THEN 'Win' ELSE 'Loss' END AS Outcome
  FROM scored
),
labelled AS (
  SELECT *,
    CASE WHEN Outcome = 'Win' THEN (TakeProfit - EntryPrice) * 10000.0::DOUBLE
         ELSE (EntryPrice - StopLoss) * -10000.0::DOUBLE END AS ResultPips_raw,
    (CASE WHEN Outcome = 'Win' THEN (TakeProfit - EntryPrice) * 10000.0::DOUBLE
          ELSE (EntryPrice - StopLoss) * -10000.0::DOUBLE END)
      / CASE WHEN contains(Symbol, 'JPY') THEN 100.0::DOUBLE ELSE 1.0::DOUBLE END AS ResultPips,
    (CASE WHEN Outcome = 'Win' THEN abs(TakeProfit - EntryPrice) * 10000.0::DOUBLE
          ELSE -abs(EntryPrice - StopLoss) * 10000.0::DOUBLE END)
      / CASE WHEN contains(Symbol, 'JPY') THEN 100.0::DOUBLE ELSE 1.0::DOUBLE END AS ResultPips_directed
  FROM outcomes
)
