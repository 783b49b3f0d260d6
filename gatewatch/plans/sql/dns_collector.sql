-- DNS query events from accepted capture lines.
@dns_lines@
SELECT gateway_id, seq, 'DNS_QUERY' AS event_type, device_ip, domain, 'A' AS query_type,
  strftime(timezone('UTC', captured_at), '%Y-%m-%dT%H:%M:%SZ') AS timestamp
FROM dns_lines WHERE accepted
