WITH polls AS (
  SELECT DISTINCT ON (gateway_id, seq) * FROM neighbor_polls
), split AS (
  SELECT gateway_id, seq, captured_at,
    string_split_regex(output, '\r\n|[\n\r\x{0b}\x{0c}\x{1c}\x{1d}\x{1e}\x{85}\x{2028}\x{2029}]') AS ls
  FROM polls
), lines AS (
  SELECT gateway_id, seq, captured_at, unnest(ls) AS line, generate_subscripts(ls, 1) AS pos FROM split
), toks AS (
  SELECT *, regexp_replace(line, '^\s+|\s+$', '', 'g') AS st,
    CASE WHEN regexp_replace(line, '^\s+|\s+$', '', 'g') = '' THEN []::VARCHAR[]
         ELSE string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') END AS t
  FROM lines
), parsed AS (
  SELECT gateway_id, seq, captured_at, pos, st, t, t[1] AS device_ip,
    CASE WHEN contains(line, 'lladdr') THEN
           CASE WHEN list_position(t, 'lladdr') > 0 THEN t[list_position(t, 'lladdr') + 1] END
         WHEN regexp_matches(line, '[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+')
          AND regexp_matches(line, '(?i)[0-9a-f]{2}-[0-9a-f]{2}-[0-9a-f]{2}-[0-9a-f]{2}-[0-9a-f]{2}-[0-9a-f]{2}')
           THEN replace(t[2], '-', ':')
    END AS device_mac
  FROM toks
), snapshots AS (
  SELECT gateway_id, seq, captured_at, device_ip, device_mac FROM (
    SELECT *, row_number() OVER (PARTITION BY gateway_id, seq, device_ip ORDER BY pos DESC) AS rn
    FROM parsed WHERE device_mac IS NOT NULL) WHERE rn = 1
), sequenced AS (
  SELECT gateway_id, seq, captured_at,
    lag(seq) OVER k AS prev_seq, lead(seq) OVER k AS next_seq, lead(captured_at) OVER k AS next_captured_at
  FROM polls WINDOW k AS (PARTITION BY gateway_id ORDER BY seq)
)
