-- Polls whose clock is behind the gateway's previous poll.
WITH p AS (
  SELECT DISTINCT ON (gateway_id, seq) gateway_id, seq, captured_at FROM neighbor_polls
), w AS (
  SELECT *, lag(seq) OVER k AS previous_seq, lag(captured_at) OVER k AS previous_captured_at
  FROM p WINDOW k AS (PARTITION BY gateway_id ORDER BY seq)
)
SELECT gateway_id, seq, captured_at, previous_seq, previous_captured_at,
  (epoch_us(previous_captured_at) - epoch_us(captured_at)) / 1000000.0 AS skew_seconds
FROM w WHERE captured_at < previous_captured_at
