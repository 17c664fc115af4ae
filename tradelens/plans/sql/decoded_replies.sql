-- Shared steps: distinct captured replies, split into quote and bar lines, with a status.
WITH r AS (
  SELECT DISTINCT * FROM feed_replies
), split AS (
  SELECT msg_id, received_at, reply, split_part(reply, '|', 1) = 'DATA' AS is_data,
         list_transform(string_split(trim(substr(reply, 6), ' ' || chr(9) || chr(13) || chr(10)), chr(10)),
                        lambda l: string_split(l, '|')) AS lines
  FROM r
), parts AS (
  SELECT *, list_filter(lines, lambda f: f[1] = 'PRICE') AS quotes, list_filter(lines, lambda f: f[1] = 'BAR') AS bars
  FROM split
), checked AS (
  SELECT *,
    len(list_filter(quotes, lambda f: len(f) < 4 OR {{num:f[3]}} IS NULL OR {{num:f[4]}} IS NULL)) > 0
    OR len(list_filter(bars, lambda f: len(f) < 7 OR {{num:f[3]}} IS NULL OR {{num:f[4]}} IS NULL
         OR {{num:f[5]}} IS NULL OR {{num:f[6]}} IS NULL
         OR NOT regexp_full_match(trim(f[7], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+')
         OR TRY_CAST(trim(f[7], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NULL)) > 0
      AS bad
  FROM parts
), decoded AS (
  SELECT *,
    CASE WHEN reply IS NULL THEN 'timeout' WHEN NOT is_data THEN 'error' WHEN bad THEN 'malformed' ELSE 'ok' END AS status
  FROM checked
), quote AS (
  SELECT msg_id, received_at, quotes[-1][2] AS symbol, {{num:quotes[-1][3]}} AS bid, {{num:quotes[-1][4]}} AS ask
  FROM decoded WHERE status = 'ok' AND len(quotes) > 0
), bar AS (
  SELECT msg_id, (i - 1)::INTEGER AS bar_index, bars[i][2] AS bar_time, {{num:bars[i][3]}} AS open,
         {{num:bars[i][4]}} AS high, {{num:bars[i][5]}} AS low, {{num:bars[i][6]}} AS close,
         TRY_CAST(trim(bars[i][7], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) AS volume
  FROM (SELECT msg_id, bars, unnest(generate_series(1, len(bars))) AS i FROM decoded WHERE status = 'ok')
)
