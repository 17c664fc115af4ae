{{decoded_replies}}
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS n_messages,
       count_if(status = 'ok') AS n_ok, count_if(status = 'error') AS n_error,
       count_if(status = 'malformed') AS n_malformed, count_if(status = 'timeout') AS n_timeout,
       sum(CASE WHEN status = 'ok' THEN len(bars) ELSE 0 END)::BIGINT AS n_bars
FROM decoded GROUP BY 1
