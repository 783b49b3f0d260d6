-- Usage deltas of interfaces and uplinks; a drop from near 2^32 to a small value is a wrap, not a reboot.
WITH s AS (
  SELECT 'interface_counters' AS source, * FROM (SELECT DISTINCT ON (gateway_id, interface, seq) * FROM interface_counters)
  UNION ALL
  SELECT 'uplink_counters' AS source, * FROM (SELECT DISTINCT ON (gateway_id, interface, seq) * FROM uplink_counters)
), w AS (
  SELECT *,
    lag(seq) OVER k AS p_seq,
    lag(bytes_sent) OVER k AS p_bs, lag(bytes_recv) OVER k AS p_br,
    lag(packets_sent) OVER k AS p_ps, lag(packets_recv) OVER k AS p_pr
  FROM s WINDOW k AS (PARTITION BY source, gateway_id, interface ORDER BY seq)
), r AS (
  SELECT *, bytes_sent < p_bs AND bytes_recv < p_br AND packets_sent < p_ps AND packets_recv < p_pr AS reboot FROM w
)
SELECT source, gateway_id, interface, seq, 'hotspot_gateway' AS device_ip,
  CAST(CASE WHEN bytes_sent >= p_bs THEN bytes_sent - p_bs
    WHEN NOT reboot AND p_bs BETWEEN 3221225472 AND 4294967295 AND bytes_sent < 1073741824 THEN 4294967296 - p_bs + bytes_sent
    ELSE 0 END AS BIGINT) AS bytes_sent,
  CAST(CASE WHEN bytes_recv >= p_br THEN bytes_recv - p_br
    WHEN NOT reboot AND p_br BETWEEN 3221225472 AND 4294967295 AND bytes_recv < 1073741824 THEN 4294967296 - p_br + bytes_recv
    ELSE 0 END AS BIGINT) AS bytes_received,
  CAST(CASE WHEN packets_sent >= p_ps THEN packets_sent - p_ps
    WHEN NOT reboot AND p_ps BETWEEN 3221225472 AND 4294967295 AND packets_sent < 1073741824 THEN 4294967296 - p_ps + packets_sent
    ELSE 0 END AS BIGINT) AS packets_sent,
  CAST(CASE WHEN packets_recv >= p_pr THEN packets_recv - p_pr
    WHEN NOT reboot AND p_pr BETWEEN 3221225472 AND 4294967295 AND packets_recv < 1073741824 THEN 4294967296 - p_pr + packets_recv
    ELSE 0 END AS BIGINT) AS packets_received,
  strftime(timezone('UTC', captured_at), '%Y-%m-%dT%H:%M:%SZ') AS timestamp
FROM r WHERE p_seq IS NOT NULL
