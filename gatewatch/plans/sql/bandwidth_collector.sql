-- Counter deltas and per-flow usage as one bandwidth event feed.
WITH s AS (
  SELECT DISTINCT ON (gateway_id, interface, seq) * FROM interface_counters
), w AS (
  SELECT *, lag(seq) OVER k AS p_seq, lag(bytes_sent) OVER k AS p_bs, lag(bytes_recv) OVER k AS p_br,
    lag(packets_sent) OVER k AS p_ps, lag(packets_recv) OVER k AS p_pr
  FROM s WINDOW k AS (PARTITION BY gateway_id, interface ORDER BY seq)
), l AS (
  SELECT DISTINCT ON (gateway_id, seq) * FROM capture_lines WHERE tool = 'conntrack'
), f AS (
  SELECT gateway_id, seq, captured_at,
    regexp_extract(line, 'src=([0-9]+\.[0-9]+\.[0-9]+\.[0-9]+)', 1) AS device_ip,
    TRY_CAST(regexp_extract(line, 'orig_bytes=([0-9]+)', 1) AS BIGINT) AS bytes_sent,
    TRY_CAST(regexp_extract(line, 'reply_bytes=([0-9]+)', 1) AS BIGINT) AS bytes_received
  FROM l
)
SELECT 'counter' AS source, gateway_id, seq, 'BANDWIDTH_USAGE' AS event_type, 'hotspot_gateway' AS device_ip,
  CAST(greatest(0, bytes_sent - p_bs) AS BIGINT) AS bytes_sent,
  CAST(greatest(0, bytes_recv - p_br) AS BIGINT) AS bytes_received,
  CAST(greatest(0, packets_sent - p_ps) AS BIGINT) AS packets_sent,
  CAST(greatest(0, packets_recv - p_pr) AS BIGINT) AS packets_received, interface,
  strftime(timezone('UTC', captured_at), '%Y-%m-%dT%H:%M:%SZ') AS timestamp
FROM w WHERE p_seq IS NOT NULL
UNION ALL
SELECT 'flow', gateway_id, seq, 'BANDWIDTH_USAGE', device_ip, bytes_sent, bytes_received, 0, 0, 'Wi-Fi',
  strftime(timezone('UTC', captured_at), '%Y-%m-%dT%H:%M:%SZ')
FROM f WHERE device_ip <> '' AND bytes_sent IS NOT NULL AND bytes_received IS NOT NULL
