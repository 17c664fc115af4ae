-- Shared steps: every logged exchange with its kind, status and ticket.
WITH f AS (
  SELECT *, string_split(command, '|') AS cmd, string_split(reply, '|') AS rep FROM exchange_log
), k AS (
  SELECT *, CASE WHEN cmd[1] IN ('TRADE', 'CLOSE', 'PING') THEN cmd[1] ELSE 'other' END AS kind,
         CASE WHEN regexp_full_match(rep[2], '[+-]?[0-9]+') THEN TRY_CAST(rep[2] AS BIGINT) END AS reply_ticket
  FROM f
), decoded AS (
  SELECT *,
    CASE WHEN kind IN ('TRADE', 'CLOSE') AND NOT wait_response THEN 'unconfirmed'
         WHEN reply IS NULL THEN 'timeout'
         WHEN kind = 'TRADE' AND rep[1] = 'SUCCESS' AND reply_ticket IS NOT NULL THEN 'accepted'
         WHEN kind = 'TRADE' AND rep[1] = 'SUCCESS' THEN 'malformed'
         WHEN kind = 'TRADE' THEN 'rejected'
         WHEN kind = 'CLOSE' AND rep[1] = 'SUCCESS' THEN 'accepted'
         WHEN kind = 'CLOSE' THEN 'rejected'
         WHEN kind = 'PING' AND reply = 'PONG' THEN 'alive'
         WHEN kind = 'PING' THEN 'unexpected'
         ELSE 'unknown' END AS status
  FROM k
), acks AS (
  SELECT *,
    CASE WHEN kind = 'TRADE' AND status = 'accepted' THEN reply_ticket
         WHEN kind = 'CLOSE' AND regexp_full_match(cmd[2], '[+-]?[0-9]+') THEN TRY_CAST(cmd[2] AS BIGINT) END AS ticket
  FROM decoded
)
