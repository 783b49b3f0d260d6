-- Epoch-timed DNS events of lines with both fields non-empty.
@dns_lines@
SELECT gateway_id, seq, 'DNS_QUERY' AS event_type, device_ip, domain,
  epoch_us(captured_at) / 1000000.0 AS epoch_seconds
FROM dns_lines WHERE accepted AND device_ip <> '' AND domain <> ''
