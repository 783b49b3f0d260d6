-- Bandwidth events from flow-table lines naming an IPv4 source and both byte counts.
WITH l AS (
  SELECT DISTINCT ON (gateway_id, seq) * FROM capture_lines WHERE tool = 'conntrack'
), p AS (
  SELECT gateway_id, seq, captured_at,
    regexp_extract(line, 'src=([0-9]+\.[0-9]+\.[0-9]+\.[0-9]+)', 1) AS device_ip,
    TRY_CAST(regexp_extract(line, 'orig_bytes=([0-9]+)', 1) AS BIGINT) AS bytes_sent,
    TRY_CAST(regexp_extract(line, 'reply_bytes=([0-9]+)', 1) AS BIGINT) AS bytes_received
  FROM l
)
SELECT gateway_id, seq, device_ip, bytes_sent, bytes_received, CAST(0 AS BIGINT) AS packets_sent,
  CAST(0 AS BIGINT) AS packets_received, 'Wi-Fi' AS interface,
  strftime(timezone('UTC', captured_at), '%Y-%m-%dT%H:%M:%SZ') AS timestamp
FROM p WHERE device_ip <> '' AND bytes_sent IS NOT NULL AND bytes_received IS NOT NULL
