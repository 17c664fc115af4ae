{{labelled_signals}}
, v AS (SELECT Session, ResultPips AS x FROM labelled WHERE Session IS NOT NULL AND ResultPips IS NOT NULL),
q AS (
  SELECT Session, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
         quantile_cont(x, 0.75) AS q3
  FROM v GROUP BY Session
)
SELECT q.Session, q.n, q.q1, q.median, q.q3,
       min(CASE WHEN v.x >= q.q1 - 1.5 * (q.q3 - q.q1) THEN v.x END) AS lo,
       max(CASE WHEN v.x <= q.q3 + 1.5 * (q.q3 - q.q1) THEN v.x END) AS hi
FROM q JOIN v USING (Session)
GROUP BY q.Session, q.n, q.q1, q.median, q.q3
