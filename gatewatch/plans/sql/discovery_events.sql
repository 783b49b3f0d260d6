-- Discovery events per qualifying neighbour line and raw events per DNS packet line.
@discovery_lines@
, packets AS (
  SELECT DISTINCT ON (gateway_id, seq) * FROM capture_lines WHERE tool = 'tcpdump'
)
SELECT 'DEVICE_DISCOVERY' AS event_type, gateway_id, seq, ip AS device_ip, mac AS device_mac, state,
  NULL::VARCHAR AS raw, strftime(timezone('UTC', captured_at), '%Y-%m-%dT%H:%M:%S.%f') AS timestamp
FROM discovery
UNION ALL
SELECT 'DNS_ACTIVITY', gateway_id, seq, NULL, NULL, NULL, line,
  strftime(timezone('UTC', captured_at), '%Y-%m-%dT%H:%M:%S.%f')
FROM packets WHERE contains(line, '.53:')
