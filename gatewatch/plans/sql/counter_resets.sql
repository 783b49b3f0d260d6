-- Samples where at least one counter went backwards.
WITH s AS (
  SELECT DISTINCT ON (gateway_id, interface, seq) * FROM interface_counters
), w AS (
  SELECT *,
    lag(seq) OVER k AS p_seq,
    lag(bytes_sent) OVER k AS p_bs, lag(bytes_recv) OVER k AS p_br,
    lag(packets_sent) OVER k AS p_ps, lag(packets_recv) OVER k AS p_pr
  FROM s WINDOW k AS (PARTITION BY gateway_id, interface ORDER BY seq)
), d AS (
  SELECT *, CAST((bytes_sent < p_bs)::INT + (bytes_recv < p_br)::INT + (packets_sent < p_ps)::INT
                 + (packets_recv < p_pr)::INT AS INTEGER) AS counters_dropped
  FROM w WHERE p_seq IS NOT NULL
)
SELECT gateway_id, interface, seq, p_seq AS previous_seq, captured_at, counters_dropped
FROM d WHERE counters_dropped > 0
