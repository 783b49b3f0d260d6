-- Traffic and DNS use of each device session, and per device what lies in none.
@presence_runs@
, sessions AS (
  SELECT gateway_id, device_ip, min(seq) AS first_seq, arg_min(captured_at, seq) AS first_seen,
    max(struct_pack(s := seq, n := next_captured_at)).n AS ended_at, arg_max(device_mac, seq) AS device_mac
  FROM runs GROUP BY gateway_id, device_ip, run
), begun AS (
  SELECT gateway_id, device_ip, first_seen, arg_max(struct_pack(q := first_seq, e := ended_at), first_seq) AS s
  FROM sessions GROUP BY ALL
),
@flow_growth@
, dns_fields AS (
  SELECT gateway_id, captured_at, string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), chr(9)) AS f
  FROM (SELECT DISTINCT ON (gateway_id, seq) * FROM capture_lines WHERE tool = 'tshark')
), used AS (
  SELECT gateway_id, captured_at, device_ip, CASE WHEN fresh THEN sent ELSE sent - old_sent END AS sent,
    CASE WHEN fresh THEN received ELSE received - old_received END AS received, NULL AS domain FROM counted
  UNION ALL
  SELECT * FROM (
    SELECT gateway_id, captured_at, regexp_replace(f[1], '^\s+|\s+$', '', 'g') AS device_ip, 0, 0,
      lower(regexp_replace(f[2], '^\s+|\s+$', '', 'g')) AS domain FROM dns_fields WHERE len(f) >= 2)
  WHERE device_ip <> '' AND domain <> ''
), booked AS (
  SELECT u.*, CASE WHEN b.s.e IS NULL OR b.s.e > u.captured_at THEN b.s.q END AS first_seq
  FROM used u ASOF LEFT JOIN begun b
    ON u.gateway_id = b.gateway_id AND u.device_ip = b.device_ip AND u.captured_at >= b.first_seen
), totals AS (
  SELECT gateway_id, device_ip, first_seq, sum(sent) AS sent, sum(received) AS received,
    count(domain) AS queries, count(DISTINCT domain) AS domains FROM booked GROUP BY ALL
)
SELECT coalesce(s.gateway_id, t.gateway_id) AS gateway_id, coalesce(s.device_ip, t.device_ip) AS device_ip, s.first_seq,
  s.first_seen, s.ended_at, s.device_mac, CAST(coalesce(sent, 0) AS BIGINT) AS bytes_sent,
  CAST(coalesce(received, 0) AS BIGINT) AS bytes_received, coalesce(queries, 0) AS queries, coalesce(domains, 0) AS domains
FROM sessions s FULL JOIN totals t
  ON s.gateway_id = t.gateway_id AND s.device_ip = t.device_ip AND s.first_seq = t.first_seq
