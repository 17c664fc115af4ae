{{labelled_signals}}
, r AS (SELECT DISTINCT * FROM signal_outcomes),
firsts AS (
  SELECT signal_id, reported_at AS first_reported, closed_at AS first_closed,
         row_number() OVER (PARTITION BY signal_id ORDER BY reported_at, outcome_id) AS rn,
         max(reported_at) OVER (PARTITION BY signal_id) AS last_reported
  FROM r
), t AS (
  SELECT signal_id, (epoch_us(first_reported) / 1e6 - epoch_us(first_closed) / 1e6) / 3600.0 AS delay_hours,
         (epoch_us(last_reported) / 1e6 - epoch_us(first_reported) / 1e6) / 3600.0 AS settle_hours
  FROM firsts WHERE rn = 1
), j AS (
  SELECT s.EventType, t.delay_hours, t.settle_hours FROM typed s JOIN t USING (signal_id) WHERE s.EventType IS NOT NULL
)
SELECT EventType, count(delay_hours) AS n, quantile_cont(delay_hours, 0.5) AS delay_median,
       quantile_cont(delay_hours, 0.9) AS delay_p90, quantile_cont(settle_hours, 0.5) AS settle_median,
       quantile_cont(settle_hours, 0.9) AS settle_p90
FROM j GROUP BY EventType
