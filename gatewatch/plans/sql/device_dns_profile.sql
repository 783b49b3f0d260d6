-- Per gateway and device: queries, distinct lower-cased domains, first and last query.
@dns_lines@
SELECT gateway_id, device_ip, count(*) AS queries, count(DISTINCT lower(domain)) AS domains,
  min(captured_at) AS first_query, max(captured_at) AS last_query
FROM dns_lines WHERE accepted AND device_ip <> '' AND domain <> '' GROUP BY ALL
