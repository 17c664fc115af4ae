{{decoded_exchanges}}
, t AS (SELECT cmd[3] AS symbol, status FROM acks WHERE kind = 'TRADE' AND len(cmd) >= 3)
SELECT symbol, count(*) AS n_sent, count_if(status = 'accepted') AS n_accepted, count_if(status = 'rejected') AS n_rejected,
       count_if(status = 'timeout') AS n_timeout, count_if(status = 'malformed') AS n_malformed,
       count_if(status = 'unconfirmed') AS n_unconfirmed,
       CASE WHEN count(*) - count_if(status = 'unconfirmed') > 0
            THEN count_if(status = 'accepted')::DOUBLE / (count(*) - count_if(status = 'unconfirmed')) END AS accept_rate
FROM t GROUP BY symbol
