@neighbor_lines@
, marked AS (
  SELECT s.*, q.prev_seq, q.next_captured_at,
    CASE WHEN lag(s.seq) OVER k IS NULL OR lag(s.seq) OVER k <> q.prev_seq THEN 1 ELSE 0 END AS start
  FROM snapshots s JOIN sequenced q ON s.gateway_id = q.gateway_id AND s.seq = q.seq
  WINDOW k AS (PARTITION BY s.gateway_id, s.device_ip ORDER BY s.seq)
), runs AS (
  SELECT *, sum(start) OVER (PARTITION BY gateway_id, device_ip ORDER BY seq) AS run FROM marked
)
