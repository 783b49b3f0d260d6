-- Polls, empty polls, most devices in a poll and unparsable lines per gateway and UTC day.
@neighbor_lines@
, per_poll AS (
  SELECT p.gateway_id, p.seq, p.captured_at,
    (SELECT count(*) FROM snapshots s WHERE s.gateway_id = p.gateway_id AND s.seq = p.seq) AS devices,
    (SELECT count(*) FROM parsed x WHERE x.gateway_id = p.gateway_id AND x.seq = p.seq
       AND x.st <> '' AND x.device_mac IS NULL) AS unparsed
  FROM polls p
)
SELECT gateway_id, CAST(timezone('UTC', captured_at) AS DATE) AS day, count(*) AS polls,
  CAST(sum(CASE WHEN devices = 0 THEN 1 ELSE 0 END) AS BIGINT) AS empty_polls,
  CAST(max(devices) AS BIGINT) AS max_devices, CAST(sum(unparsed) AS BIGINT) AS unparsed_lines
FROM per_poll GROUP BY ALL
