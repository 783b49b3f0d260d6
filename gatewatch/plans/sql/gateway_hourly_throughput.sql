-- Counter deltas summed per gateway interface and UTC hour of the later sample.
WITH s AS (
  SELECT DISTINCT ON (gateway_id, interface, seq) * FROM interface_counters
), w AS (
  SELECT *,
    lag(seq) OVER k AS p_seq,
    lag(bytes_sent) OVER k AS p_bs, lag(bytes_recv) OVER k AS p_br,
    lag(packets_sent) OVER k AS p_ps, lag(packets_recv) OVER k AS p_pr
  FROM s WINDOW k AS (PARTITION BY gateway_id, interface ORDER BY seq)
)
SELECT gateway_id, interface,
  timezone('UTC', date_trunc('hour', timezone('UTC', captured_at))) AS hour_start,
  CAST(sum(greatest(0, bytes_sent - p_bs)) AS BIGINT) AS bytes_sent,
  CAST(sum(greatest(0, bytes_recv - p_br)) AS BIGINT) AS bytes_received,
  CAST(sum(greatest(0, packets_sent - p_ps)) AS BIGINT) AS packets_sent,
  CAST(sum(greatest(0, packets_recv - p_pr)) AS BIGINT) AS packets_received,
  count(*) AS samples
FROM w WHERE p_seq IS NOT NULL
GROUP BY ALL
