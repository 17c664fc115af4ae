{{labelled_signals}}
, v AS (SELECT Session, ResultPips AS x FROM labelled WHERE Session IS NOT NULL AND ResultPips IS NOT NULL),
p AS (
  SELECT Session, count(*) AS n, stddev_samp(x) AS s, min(x) AS lo, max(x) AS hi FROM v GROUP BY Session
  HAVING count(*) >= 2 AND stddev_samp(x) > 0
),
grid AS (
  SELECT Session, n, s * pow(n::DOUBLE, -0.2) AS h, point::INTEGER AS point,
         (lo - 2 * s * pow(n::DOUBLE, -0.2)) + point * ((hi + 2 * s * pow(n::DOUBLE, -0.2))
           - (lo - 2 * s * pow(n::DOUBLE, -0.2))) / 99.0 AS x
  FROM p, range(0, 100) AS r(point)
)
SELECT g.Session, g.point, g.x,
       sum(exp(-0.5 * ((g.x - v.x) / g.h) * ((g.x - v.x) / g.h))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM grid g JOIN v USING (Session)
GROUP BY g.Session, g.point, g.x, g.n, g.h
