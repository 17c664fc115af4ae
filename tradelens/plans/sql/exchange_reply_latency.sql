{{decoded_exchanges}}
, waited AS (
  SELECT kind, sent_at::DATE AS sent_date, epoch_us(replied_at) / 1e6 - epoch_us(sent_at) / 1e6 AS seconds
  FROM decoded LEFT JOIN exchange_times USING (msg_id) WHERE wait_response
)
SELECT kind, sent_date, count(*) AS n_waited, count(seconds) AS n_answered, count(*) FILTER (seconds > 10) AS n_late,
       quantile_cont(seconds, 0.5) AS median_seconds, quantile_cont(seconds, 0.95) AS p95_seconds, max(seconds) AS max_seconds
FROM waited GROUP BY ALL
