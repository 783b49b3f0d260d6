-- Distinct addresses and MACs per gateway and UTC day, with that day's polls.
@neighbor_lines@
, dev AS (
  SELECT gateway_id, CAST(timezone('UTC', captured_at) AS DATE) AS day, count(DISTINCT device_ip) AS devices,
    count(DISTINCT replace(lower(device_mac), '-', ':')) AS macs
  FROM snapshots GROUP BY ALL
), pol AS (
  SELECT gateway_id, CAST(timezone('UTC', captured_at) AS DATE) AS day, count(*) AS polls FROM polls GROUP BY ALL
)
SELECT dev.gateway_id, dev.day, devices, macs, polls FROM dev JOIN pol USING (gateway_id, day)
