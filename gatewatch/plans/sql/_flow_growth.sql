flow_tables AS (
  SELECT DISTINCT ON (gateway_id, seq) *, string_split_regex(output, '\r\n|[\n\r]') AS ls FROM flow_polls
), flow_lines AS (
  SELECT gateway_id, seq, captured_at, unnest(ls) AS line, generate_subscripts(ls, 1) AS pos FROM flow_tables
), listed AS (
  SELECT gateway_id, seq, captured_at, pos,
    regexp_extract(line, 'src=([0-9]+\.[0-9]+\.[0-9]+\.[0-9]+)', 1) AS device_ip,
    concat_ws(' ', regexp_extract(line, '\S+'), regexp_extract(line, 'dst=\S*'),
      regexp_extract(line, 'sport=\S*'), regexp_extract(line, 'dport=\S*')) AS flow,
    TRY_CAST(regexp_extract(line, 'orig_bytes=([0-9]+)', 1) AS BIGINT) AS sent,
    TRY_CAST(regexp_extract(line, 'reply_bytes=([0-9]+)', 1) AS BIGINT) AS received
  FROM flow_lines
), grown AS (
  SELECT *, lag(sent) OVER f AS old_sent, lag(received) OVER f AS old_received
  FROM listed WHERE device_ip <> '' AND sent IS NOT NULL AND received IS NOT NULL
  WINDOW f AS (PARTITION BY gateway_id, device_ip, flow ORDER BY seq, pos)
), counted AS (
  SELECT *, old_sent IS NULL OR sent < old_sent OR received < old_received AS fresh FROM grown
)
