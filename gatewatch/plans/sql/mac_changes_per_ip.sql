-- Polls, distinct MACs and MAC changes per gateway and address.
@neighbor_lines@
, m AS (
  SELECT gateway_id, device_ip, seq, replace(lower(device_mac), '-', ':') AS mac FROM snapshots
), c AS (
  SELECT *, lag(mac) OVER (PARTITION BY gateway_id, device_ip ORDER BY seq) AS prev FROM m
)
SELECT gateway_id, device_ip, count(*) AS polls, count(DISTINCT mac) AS macs,
  CAST(sum(CASE WHEN prev IS NOT NULL AND prev <> mac THEN 1 ELSE 0 END) AS BIGINT) AS changes
FROM c GROUP BY ALL
