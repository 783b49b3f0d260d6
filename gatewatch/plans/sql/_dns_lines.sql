WITH l AS (
  SELECT DISTINCT ON (gateway_id, seq) * FROM capture_lines WHERE tool = 'tshark'
), f AS (
  SELECT *, string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), chr(9)) AS fields FROM l
), dns_lines AS (
  SELECT gateway_id, seq, captured_at, len(fields) >= 2 AS accepted,
    regexp_replace(fields[1], '^\s+|\s+$', '', 'g') AS device_ip,
    regexp_replace(fields[2], '^\s+|\s+$', '', 'g') AS domain
  FROM f
)
