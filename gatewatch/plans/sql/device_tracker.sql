-- First-seen devices plus one activity event per packet line.
@discovery_lines@
, packets AS (
  SELECT DISTINCT ON (gateway_id, seq) * FROM capture_lines WHERE tool = 'tcpdump'
)
SELECT 'device_seen' AS event_type, gateway_id, seq,
  strftime(timezone('UTC', captured_at), '%Y-%m-%dT%H:%M:%S.%f') AS timestamp, ip, mac, state,
  NULL::VARCHAR AS raw_log
FROM first_pairs
UNION ALL
SELECT 'network_activity', gateway_id, seq, strftime(timezone('UTC', captured_at), '%Y-%m-%dT%H:%M:%S.%f'),
  NULL, NULL, NULL, regexp_replace(line, '^\s+|\s+$', '', 'g')
FROM packets
