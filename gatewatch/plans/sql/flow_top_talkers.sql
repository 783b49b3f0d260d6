-- Each gateway's five devices with the most flow bytes per UTC day.
WITH l AS (
  SELECT DISTINCT ON (gateway_id, seq) * FROM capture_lines WHERE tool = 'conntrack'
), p AS (
  SELECT gateway_id, CAST(timezone('UTC', captured_at) AS DATE) AS day,
    regexp_extract(line, 'src=([0-9]+\.[0-9]+\.[0-9]+\.[0-9]+)', 1) AS device_ip,
    TRY_CAST(regexp_extract(line, 'orig_bytes=([0-9]+)', 1) AS BIGINT) AS s,
    TRY_CAST(regexp_extract(line, 'reply_bytes=([0-9]+)', 1) AS BIGINT) AS r
  FROM l
), d AS (
  SELECT gateway_id, day, device_ip, CAST(sum(s + r) AS BIGINT) AS flow_bytes
  FROM p WHERE device_ip <> '' AND s IS NOT NULL AND r IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY gateway_id, day ORDER BY flow_bytes DESC, device_ip) AS INTEGER) AS rank
  FROM d
)
SELECT gateway_id, day, rank, device_ip, flow_bytes FROM r WHERE rank <= 5
