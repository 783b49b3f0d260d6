-- Addresses listed by two or more gateways.
@neighbor_lines@
SELECT device_ip, count(DISTINCT gateway_id) AS gateways,
  count(DISTINCT replace(lower(device_mac), '-', ':')) AS macs
FROM snapshots GROUP BY device_ip HAVING count(DISTINCT gateway_id) >= 2
