-- Runs of consecutive polls listing each device on its gateway.
@presence_runs@
SELECT gateway_id, device_ip, min(seq) AS first_seq, arg_min(captured_at, seq) AS first_seen,
  max(seq) AS last_seq, max(struct_pack(s := seq, n := next_captured_at)).n AS ended_at, count(*) AS polls,
  count(DISTINCT replace(lower(device_mac), '-', ':')) AS macs
FROM runs GROUP BY gateway_id, device_ip, run
