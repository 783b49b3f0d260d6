-- Growth of each flow between listings of the flow table, per gateway, UTC day and device.
WITH
@flow_growth@
SELECT gateway_id, CAST(timezone('UTC', captured_at) AS DATE) AS day, device_ip, count(DISTINCT flow) AS flows,
  CAST(sum(CASE WHEN fresh THEN sent ELSE sent - old_sent END) AS BIGINT) AS bytes_sent,
  CAST(sum(CASE WHEN fresh THEN received ELSE received - old_received END) AS BIGINT) AS bytes_received
FROM counted GROUP BY ALL
