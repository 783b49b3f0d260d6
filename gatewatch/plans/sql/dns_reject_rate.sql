-- Lines, rejects and accepted lines with an empty field, per gateway and UTC day.
@dns_lines@
SELECT gateway_id, CAST(timezone('UTC', captured_at) AS DATE) AS day, count(*) AS lines,
  CAST(sum(CASE WHEN NOT accepted THEN 1 ELSE 0 END) AS BIGINT) AS rejected,
  CAST(sum(CASE WHEN accepted AND (device_ip = '' OR domain = '') THEN 1 ELSE 0 END) AS BIGINT) AS empty_fields
FROM dns_lines GROUP BY ALL
