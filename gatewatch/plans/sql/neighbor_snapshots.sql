-- One row per present device per distinct poll.
@neighbor_lines@
SELECT gateway_id, seq, captured_at, device_ip, device_mac FROM snapshots
