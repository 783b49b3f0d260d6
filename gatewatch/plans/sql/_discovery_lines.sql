@neighbor_lines@
, discovery AS (
  SELECT gateway_id, seq, captured_at, pos, t[1] AS ip, t[5] AS mac, coalesce(t[6], 'UNKNOWN') AS state
  FROM toks WHERE len(t) >= 5
), first_pairs AS (
  SELECT gateway_id, ip, mac, arg_min(state, seq * 1000000 + pos) AS state,
    arg_min(seq, seq * 1000000 + pos) AS seq, arg_min(captured_at, seq * 1000000 + pos) AS captured_at
  FROM discovery GROUP BY gateway_id, ip, mac
)
