-- New address and MAC pairs per gateway per UTC day of first sighting.
@discovery_lines@
SELECT gateway_id, CAST(timezone('UTC', captured_at) AS DATE) AS day, count(*) AS new_pairs,
  count(DISTINCT ip) AS new_ips, count(DISTINCT mac) AS new_macs
FROM first_pairs GROUP BY ALL
