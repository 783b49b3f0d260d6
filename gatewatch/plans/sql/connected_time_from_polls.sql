-- Closed presence runs of positive whole-second length, per gateway and device.
@neighbor_lines@
, marked AS (
  SELECT s.*, q.prev_seq, q.next_captured_at,
    CASE WHEN lag(s.seq) OVER k IS NULL OR lag(s.seq) OVER k <> q.prev_seq THEN 1 ELSE 0 END AS start
  FROM snapshots s JOIN sequenced q ON s.gateway_id = q.gateway_id AND s.seq = q.seq
  WINDOW k AS (PARTITION BY s.gateway_id, s.device_ip ORDER BY s.seq)
), runs AS (
  SELECT *, sum(start) OVER (PARTITION BY gateway_id, device_ip ORDER BY seq) AS run FROM marked
), spans AS (
  SELECT gateway_id, device_ip, arg_min(captured_at, seq) AS first_seen, max(struct_pack(s := seq, n := next_captured_at)).n AS ended_at
  FROM runs GROUP BY gateway_id, device_ip, run
), secs AS (
  SELECT gateway_id, device_ip,
    CAST(trunc((epoch_us(ended_at) - epoch_us(first_seen)) / 1000000.0) AS BIGINT) AS s
  FROM spans WHERE ended_at IS NOT NULL
)
SELECT gateway_id, device_ip, count(*) AS sessions, CAST(sum(s) AS BIGINT) AS seconds
FROM secs WHERE s > 0 GROUP BY ALL
