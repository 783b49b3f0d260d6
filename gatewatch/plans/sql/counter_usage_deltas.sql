-- Usage deltas from cumulative interface counters.
WITH s AS (
  SELECT DISTINCT ON (gateway_id, interface, seq) * FROM interface_counters
), w AS (
  SELECT *,
    lag(seq) OVER k AS p_seq,
    lag(bytes_sent) OVER k AS p_bs, lag(bytes_recv) OVER k AS p_br,
    lag(packets_sent) OVER k AS p_ps, lag(packets_recv) OVER k AS p_pr
  FROM s WINDOW k AS (PARTITION BY gateway_id, interface ORDER BY seq)
)
SELECT gateway_id, interface, seq, 'hotspot_gateway' AS device_ip,
  CAST(greatest(0, bytes_sent - p_bs) AS BIGINT) AS bytes_sent,
  CAST(greatest(0, bytes_recv - p_br) AS BIGINT) AS bytes_received,
  CAST(greatest(0, packets_sent - p_ps) AS BIGINT) AS packets_sent,
  CAST(greatest(0, packets_recv - p_pr) AS BIGINT) AS packets_received,
  strftime(timezone('UTC', captured_at), '%Y-%m-%dT%H:%M:%SZ') AS timestamp
FROM w WHERE p_seq IS NOT NULL
