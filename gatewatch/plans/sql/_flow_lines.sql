flow_lines AS (
  SELECT * FROM (
    SELECT gateway_id, seq, captured_at,
      regexp_extract(line, 'src=([0-9]+\.[0-9]+\.[0-9]+\.[0-9]+)', 1) AS device_ip,
      TRY_CAST(regexp_extract(line, 'orig_bytes=([0-9]+)', 1) AS BIGINT) AS bytes_sent,
      TRY_CAST(regexp_extract(line, 'reply_bytes=([0-9]+)', 1) AS BIGINT) AS bytes_received
    FROM (SELECT DISTINCT ON (gateway_id, seq) * FROM capture_lines WHERE tool = 'conntrack'))
  WHERE device_ip <> '' AND bytes_sent IS NOT NULL AND bytes_received IS NOT NULL
)
