-- First sighting of each address and MAC pair per gateway.
@discovery_lines@
SELECT gateway_id, ip, mac, state, seq, 'device_seen' AS event_type,
  strftime(timezone('UTC', captured_at), '%Y-%m-%dT%H:%M:%S.%f') AS timestamp
FROM first_pairs
