-- Connect and disconnect events between successive polls of each gateway.
@neighbor_lines@
, connects AS (
  SELECT s.gateway_id, s.seq, s.device_ip, s.device_mac, 'connected' AS action, s.captured_at AS at_time
  FROM snapshots s JOIN sequenced q ON s.gateway_id = q.gateway_id AND s.seq = q.seq
  WHERE NOT EXISTS (SELECT 1 FROM snapshots o WHERE o.gateway_id = s.gateway_id AND o.seq = q.prev_seq
                    AND o.device_ip = s.device_ip)
), disconnects AS (
  SELECT s.gateway_id, q.next_seq AS seq, s.device_ip, s.device_mac, 'disconnected' AS action,
    q.next_captured_at AS at_time
  FROM snapshots s JOIN sequenced q ON s.gateway_id = q.gateway_id AND s.seq = q.seq
  WHERE q.next_seq IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM snapshots o WHERE o.gateway_id = s.gateway_id AND o.seq = q.next_seq AND o.device_ip = s.device_ip)
), events AS (SELECT * FROM connects UNION ALL SELECT * FROM disconnects)
SELECT gateway_id, seq,
  CASE WHEN action = 'connected' THEN 'DEVICE_CONNECTED' ELSE 'DEVICE_DISCONNECTED' END AS event_type,
  device_ip, device_mac, action AS event_action,
  device_mac || '-' || md5(concat_ws('|', gateway_id, CAST(seq AS VARCHAR), device_ip, action)) AS session_id,
  strftime(timezone('UTC', at_time), '%Y-%m-%dT%H:%M:%SZ') AS timestamp
FROM events
