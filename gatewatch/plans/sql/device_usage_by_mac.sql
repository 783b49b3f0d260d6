-- Captured lines booked to the MAC that held their address at that moment, per gateway and UTC day.
@neighbor_lines@
, dns_fields AS (
  SELECT gateway_id, captured_at, string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), chr(9)) AS f
  FROM (SELECT DISTINCT ON (gateway_id, seq) * FROM capture_lines WHERE tool = 'tshark')
), queries AS (
  SELECT gateway_id, captured_at, regexp_replace(f[1], '^\s+|\s+$', '', 'g') AS device_ip,
    regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS domain
  FROM dns_fields WHERE len(f) >= 2
),
@flow_lines@
, used AS (
  SELECT gateway_id, captured_at, device_ip, bytes_sent, bytes_received, NULL AS domain FROM flow_lines
  UNION ALL
  SELECT gateway_id, captured_at, device_ip, 0, 0, domain FROM queries WHERE device_ip <> '' AND domain <> ''
), held AS (
  SELECT gateway_id, device_ip, captured_at, arg_max(device_mac, seq) AS device_mac FROM snapshots GROUP BY ALL
)
SELECT u.gateway_id, CAST(timezone('UTC', u.captured_at) AS DATE) AS day,
  replace(lower(h.device_mac), '-', ':') AS device_mac, count(DISTINCT u.device_ip) AS addresses,
  CAST(sum(bytes_sent) AS BIGINT) AS bytes_sent, CAST(sum(bytes_received) AS BIGINT) AS bytes_received,
  count(domain) AS queries, count(DISTINCT lower(domain)) AS domains
FROM used u ASOF LEFT JOIN held h
  ON u.gateway_id = h.gateway_id AND u.device_ip = h.device_ip AND u.captured_at >= h.captured_at
GROUP BY ALL
