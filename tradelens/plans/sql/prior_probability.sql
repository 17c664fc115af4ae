{{labelled_signals}}
SELECT signal_id, EventType,
  CASE EventType
    WHEN 'BullishEngulfing' THEN 0.58::DOUBLE WHEN 'BearishEngulfing' THEN 0.56::DOUBLE
    WHEN 'BullishSweep' THEN 0.55::DOUBLE WHEN 'BearishSweep' THEN 0.54::DOUBLE
    WHEN 'BullishBreakout' THEN 0.60::DOUBLE WHEN 'BearishBreakout' THEN 0.59::DOUBLE
    WHEN 'SupportRetest' THEN 0.62::DOUBLE WHEN 'ResistanceRetest' THEN 0.60::DOUBLE
    WHEN 'BullishEMACross' THEN 0.52::DOUBLE WHEN 'BearishEMACross' THEN 0.51::DOUBLE
    WHEN 'Consolidation' THEN 0.48::DOUBLE WHEN 'HighVolumeBullish' THEN 0.57::DOUBLE
    WHEN 'HighVolumeBearish' THEN 0.56::DOUBLE WHEN 'LowVolume' THEN 0.45::DOUBLE
    ELSE 0.5::DOUBLE END AS SuccessProbability
FROM typed
